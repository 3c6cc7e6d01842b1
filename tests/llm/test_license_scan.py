"""License detection against a plain search over the words.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from farewise.llm import license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


def words(text):
    return ["".join(c.lower() if c < "\x80" else c for c in w) for w in WORD.findall(text or "")]


def based(text):
    own = words(text)
    hits = [(i, label) for phrase, label in BASE.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in hits]
    return len(own), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in hits}))


def scanned(spark, rows):
    out = license_scan.scan(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, row string, label int"))
    assert out.columns == COLUMNS
    return out.collect()


def test_phrases_are_found_in_whole_texts(spark):
    rng = random.Random(6)
    pool = ["under", "THE", "mit", "license", "Apache", "version", "2", "cc", "by", "nc", "Lizenz", "é", "K", "日本"]
    rows = [(i, "".join(rng.choice(pool) + rng.choice([" ", "-", "\n", ", ", "_"]) for _ in range(rng.choice([3, 30, 200])))) for i in range(600)]
    rows += [(1000, None), (1001, ""), (1002, " ?! "), (1003, "cc by nc " * 20_000), (1004, "x " * 50_000 + "Under the MIT-License"), (1005, "cc by ncé cc by NC")]
    rows += [(None, "cc by nc"), (None, "cc by nc"), (1005, "cc by nc")]
    found = scanned(spark, rows)
    key = lambda row: tuple(-1 if v is None else v for v in row)
    assert sorted((tuple(r)[:6] for r in found), key=key) == sorted(((i, *based(t)) for i, t in rows), key=key)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found)


def test_names_are_told_apart(spark):
    cases = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
        "Released under the MIT License.": "mit",
        "Licensed under the Apache License, Version 2.0.": "apache-2",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc,cc-by-nc-sa",
        "SPDX-License-Identifier: LGPL-2.1-only": "lgpl-2.1",
        "GPLv2 or later; docs under the GFDL": "gfdl,gpl-2",
        "GNU Lesser General Public License v3": "lgpl-3",
        "The GPL, as you know it": "gpl",
        "dual-licensed: BSD-3-Clause / Mozilla Public License 2.0": "bsd-3-clause,mpl-2",
        "mit dem Zug nach Hause, by car": "",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    }
    found = {r.doc_id: r.labels for r in scanned(spark, list(enumerate(cases)))}
    assert {text: found[i] for i, text in enumerate(cases)} == cases


def test_which_detections_stand(spark):
    """A rule inside a longer match gives way, and so does one that a stronger group's match overlaps."""
    rule = license_scan.Rule
    rules = (rule("long", "b", "a b c"), rule("inner", "b", "b"), rule("later", "c", "c d", 1), rule("free", "e", "d e", 2), rule("same", "f", "f", 1), rule("twin", "f", "f", 1))
    found = license_scan.scan(spark.createDataFrame([(1, "a b c d e"), (2, "b c d"), (3, "f b")], "doc_id int, text string"), (), rules)
    assert {r.doc_id: r.labels for r in found.collect()} == {1: "long", 2: "inner,later", 3: "inner,same"}


def test_rules_name_a_word_of_their_own_matches():
    rules = license_scan.signature_rules()
    assert len(rules) > 200 and all(re.search(rf"\b{r.keyword}\b", r.pattern.replace("licen[cs]e", "license")) or r.keyword in r.pattern for r in rules)


def test_no_documents(spark):
    assert scanned(spark, []) == []
