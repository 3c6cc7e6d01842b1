"""The mixing stage of the corpus pipeline. All texts here are made up for the test."""

from __future__ import annotations

import os

import pytest
from farewise.llm import mixing


def test_vocabulary_stays_out_of_query_plans(spark, monkeypatch):
    """Spark copies and prints a plan many times, so one that holds a whole vocabulary fills the driver's memory."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    words = spark.createDataFrame([("en", "thing", 3), ("de", "für", 2)], "domain string, word string, n long")
    plans, collect = [], type(words).collect

    def noted(df):
        plans.append(df._jdf.queryExecution().toString())
        return collect(df)

    monkeypatch.setattr(type(words), "collect", noted)
    rates = mixing.token_rates(words, ("de", "en"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert rates == (len(_ids(" für")) / 5, len(_ids(" thing")) / 6)
    assert plans and max(map(len, plans)) < 50_000


def _ids(text: str) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
