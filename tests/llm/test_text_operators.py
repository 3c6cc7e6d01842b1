"""The text operators on small built rows, against brute force, round trips or held-out accuracy.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import functools
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farewise.llm import (
    disclosure,
    jaccard_join,
    mixing,
    nearest,
    packing,
    piece_counts,
    quality_classifier,
    quality_rules,
    token_tables,
    url_templates,
)

LONG = " ".join(f"word{i}" for i in range(30_000))
ODD = [(1, None), (2, ""), (3, "   \n\t "), (4, "one"), (5, "one"), (6, LONG), (7, "a  b \n c"), (8, "É ß 日本 x y")]


def frame(spark, rows, schema="doc_id long, text string"):
    """Rows with a further column whose name the operators use themselves."""
    return spark.createDataFrame(rows, schema).withColumn("id", F.lit("other"))


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@functools.lru_cache
def tokenizer(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def expected_ids(path, text):
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = list(ODD)
    for base in range(12):
        text = rng.choices(words, k=rng.choice([6, 40, 120]))
        for _ in range(rng.choice([1, 3, 8])):
            copy = list(text)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) + 10, " ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy)))

    def shingles(text):
        w = (text or "").lower().replace("É", "É").encode().split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()

    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    found = jaccard_join.near_duplicate_groups(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert jaccard_join.near_duplicate_groups(frame(spark, [])).count() == 0


def test_packing_and_token_tables_round_trip(spark, vocabulary, tmp_path):
    texts = [*ODD, (9, "a<|endoftext|>b stone river <|endoftext|>")]
    docs = frame(spark, texts)
    pieces = packing.pack(docs, vocabulary, length=64, end_id=1)
    rows = pieces.orderBy("doc_id", "start").collect()
    for doc_id, text in texts:
        own = b"".join(bytes(r.input_ids) for r in rows if r.doc_id == doc_id)
        assert np.frombuffer(own, "<u4").tolist() == [*expected_ids(vocabulary, text), 1]
    made = packing.sequences(pieces, 64).orderBy("sequence_id").collect()
    assert [r.sequence_id for r in made] == list(range(len(made))) and all(len(r.input_ids) == 64 for r in made)
    path = f"{tmp_path}/tokens"
    token_tables.write_tokens(docs, path, vocabulary, end_id=2)
    found = {r.doc_id: r.input_ids for r in token_tables.read_tokens(spark, path).collect()}
    assert found == {i: [*expected_ids(vocabulary, t), 2] for i, t in texts}
    assert token_tables.read_tokens(spark, path, 4, 5).count() == 2
    assert packing.pack(frame(spark, []), vocabulary).count() == 0


def test_piece_counts_are_greedy(spark, vocabulary):
    pieces = [b"a", b"b", b"ab", b"abc", b"bcd", b"c", b"cde", b" ", b" a", b" abcdx"]
    count = piece_counts.PieceCounter(pieces).count

    def greedy(word):
        n = at = 0
        while at < len(word):
            ends = [e for e in range(len(word), at, -1) if word[at:e] in pieces]
            if not ends:
                return 1
            n, at = n + 1, ends[0]
        return n

    for size in range(6):
        for word in itertools.product(b" abcdx", repeat=size):
            assert count(bytes(word)) == greedy(bytes(word))
    found = {r.doc_id: (r.n_words, r.n_pieces) for r in piece_counts.count_pieces(frame(spark, ODD), vocabulary).collect()}
    assert found[1] == found[2] == found[3] == (0, 0) and found[4] == found[5] and found[6][0] == 30_000


def test_personal_data_and_disclosing_words(spark):
    value = "anna@example.org"
    rows = [(i, f"nr{chr(97 + i)} our zebrafish keeper {value} lives {'far near here there away'.split()[i % 5]} {chr(97 + i) * 4}") for i in range(6)]
    rows += [(i, f"the keeper lives far away {i}") for i in range(10, 60)]
    rows += [(100, None), (101, ""), (102, "card 4111 1111 1111 1111, ip 10.0.0.1, +1 (017) 555-7713"), (103, "9" * 50_000 + "a" * 50_000)]
    found = {r.doc_id: r for r in disclosure.personal_spans(frame(spark, rows)).collect()}
    assert len(found) == len(rows) and found[103].spans == found[100].spans == []
    assert [s.split(":")[0] for s in found[102].spans] == ["ip", "card", "phone"]
    text = {r.doc_id: r.text for r in disclosure.sanitised(frame(spark, rows)).collect()}
    assert value not in text[0] and "zebrafish" not in text[0] and text[10] == rows[6][1] and text[100] is None


def test_disclosing_words_far_from_the_mention(spark):
    filler = lambda i: " ".join(["the house near the road and the river"] * 5 + [f"n{i}"])
    rows = [(i, f"{filler(i)} anna@example.org {filler(i)} zebrafish {filler(i)} Zebrafish.") for i in range(6)] + [(i, filler(i)) for i in range(10, 70)]
    text = {r.doc_id: r.text for r in disclosure.sanitised(frame(spark, rows)).collect()}
    assert all("ebrafish" not in text[i] and text[i].count("[TERM]") == 2 for i in range(6)) and text[10] == rows[6][1]


def test_words_that_disclose_an_entity_mentioned_once(spark):
    rows = [(1, "the zebrafish keeper anna@example.org lives near the river")] + [(i, f"the keeper lives near the river {i}") for i in range(10, 110)]
    text = {r.doc_id: r.text for r in disclosure.sanitised(frame(spark, rows)).collect()}
    assert text[1] == "the [TERM] keeper [EMAIL] lives near the river" and text[10] == rows[1][1]


def test_a_user_name_stands_out_from_rare_words(spark):
    """Every text has rare words of its own; only the name beside the address tells who wrote it."""
    rare = lambda i: " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{w}" for w in ("stone", "river", "cloud", "table", "window", "paper", "garden", "street") * 5)
    rows = [(i, f"{rare(i)} house near the road") for i in range(600)]
    rows[3] = (3, f"{rows[3][1]} written by kestrel-42 anna@example.org")
    rows[5] = (5, f"{rows[5][1]} call +1 (017) 555-7713")
    text = {r.doc_id: r.text for r in disclosure.sanitised(frame(spark, rows)).collect()}
    assert text[3] == f"{rare(3)} house near the road written by [TERM] [EMAIL]" and text[5] == f"{rare(5)} house near the road call [PHONE]"


def test_copies_do_not_hide_disclosing_words(spark):
    rows = [(i, f"our zebrafish keeper anna@example.org lives here {i}") for i in range(5)] + [(i, f"the keeper lives here {i}") for i in range(10, 110)]
    copies = [(i, rows[0][1]) for i in range(1000, 1400)]
    text = {r.doc_id: r.text for r in disclosure.sanitised(frame(spark, rows + copies)).collect()}
    assert all("zebrafish" not in text[i] and "keeper" in text[i] for i in [*range(5), 1000])


def test_url_rules_and_templates(spark):
    rows = [(1, None), (2, "no host"), (3, "http://A.Example.ORG/es/1"), (4, "http://example.org/en/12?x"), (5, "https://x.com/fr/a"), (6, "https://y.net/1/")]
    rows += [(i, f"https://bad.com/de/{i}") for i in range(10, 60)] + [(99, "https://bad.com/de"), (100, "https://bad.com/it/7")]
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in url_templates.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert found[1] == found[2] == ("", None, "allow") and found[3] == ("a.example.org", "example.org/es/", "block")
    assert found[4][1:] == ("example.org/en/1", "block") and found[6][1:] == (None, "allow") and found[100][1:] == (None, "block")


@pytest.mark.parametrize("shared, links", [(460, True), (445, True), (444, False), (375, False)])
def test_short_hashes_tell_links_from_other_pairs(shared, links):
    """A quarter of a shingle's hash loses no link, and leaves hardly any other pair whose full sets must be fetched."""
    rng = np.random.default_rng(4)
    for kind in (np.uint16, np.uint64):
        n_kept = 0
        for _ in range(50):
            every = rng.integers(0, 1 << 64, 1000, dtype=np.uint64)
            cut = np.uint64(64 - 8 * np.dtype(kind).itemsize)
            sides = [(np.sort(x) >> cut).astype(kind).tobytes() for x in (every[:500], every[500 - shared : 1000 - shared])]
            batch = pa.RecordBatch.from_pydict({"a": [1], "b": [2], "sa": sides[:1], "sb": sides[1:]})
            n_kept += sum(out.num_rows for out in jaccard_join._similar(80, kind)([batch]))
        assert n_kept == 50 if links else n_kept <= (10 if kind is np.uint16 else 0)


def test_mixing_meets_its_targets(spark):
    english, german = "the thing that they thought of then ", "über schöne Bäche ziehen Schüler täglich "
    rows = [(i, english * 5 if i % 4 else german * 5) for i in range(400)] + [(1000, None), (1001, "")]
    docs = frame(spark, rows)
    labelled = docs.where("doc_id < 100").select("doc_id", F.when(F.col("doc_id") % 4 == 0, "de").otherwise("en").alias("domain"))
    mix, _ = mixing.fit(docs, labelled, {"de": 1, "en": 1})
    assert all(abs(a - b) <= 0.01 * b for a, b in zip(mix.totals, mix.targets))
    mixed = mixing.mixed_documents(docs, labelled, {"de": 1, "en": 1})
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == len(rows)


def test_mixing_meets_its_targets_in_tokens(spark, vocabulary):
    """The domains are no languages, and a record has many more tokens for each word than a story."""
    rng = random.Random(8)
    story = "the river ran past an old stone house and the people there told of green hills".split()
    record = lambda: f"id={rng.randrange(10**9)};x{rng.randrange(10**6)}/{rng.randrange(10**6)}"
    rows = [(i, " ".join(rng.choices(story, k=50) if i % 3 else (record() for _ in range(20)))) for i in range(600)] + [(1000, None), (1001, "")]
    docs = frame(spark, rows)
    labelled = docs.where("doc_id < 200").select("doc_id", F.when(F.col("doc_id") % 3 == 0, "records").otherwise("stories").alias("domain"))
    mix, members = mixing.fit(docs, labelled, {"records": 0.3, "stories": 0.7}, vocabulary=vocabulary)
    rates = {r.doc_id: r.rate for r in members.select("doc_id", mix.rate().alias("rate")).collect()}
    tokens = {i: rates[i] * len(expected_ids(vocabulary, text)) for i, text in rows}
    assert sum(n for i, n in tokens.items() if i % 3 == 0 and i < 600) / sum(tokens.values()) == pytest.approx(0.3, abs=0.03)
    empty, _ = mixing.fit(frame(spark, []), labelled.limit(0), {"records": 1, "stories": 1}, vocabulary=vocabulary)
    assert empty.steps == ()


def test_mixing_learns_from_every_labelled_document(spark):
    """Whichever few labelled texts are unlike the others, their words and tokens count."""
    rows = [(i, f"plain words here item{i}") for i in range(2500)]
    docs = frame(spark, rows)
    labelled = docs.select("doc_id", F.lit("a").alias("domain"))
    words = mixing.word_counts(docs, labelled)
    counts = {r.word: r.n for r in words.collect()}
    assert counts["plain"] == 2500 and all(counts[f"item{i}"] == 1 for i in range(2500))
    sizes = [len(w) + 1 for w in counts for _ in range(counts[w])]
    assert mixing.token_rates(words, ("a", "b"), None) == (pytest.approx(len(sizes) / sum(sizes)),) * 2


def test_longest_pieces():
    pattern = mixing.longest_piece(["a", "b", "ab", "abcd", "c", "(", "b("])
    assert re.findall(pattern, "abcabcd(b(zab") == ["ab", "c", "abcd", "(", "b(", "z", "ab"]


def test_quality_rules_keep_good_documents(spark):
    assert quality_rules.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** 0.01, abs=1e-6)
    good = [(i, " ".join(f"w{i}x{j}" for j in range(60))) for i in range(600)]
    bad = [(i, " ".join(f"w{i}$$$ | y{j}" for j in range(60))) for i in range(1000, 1100)]
    docs = frame(spark, good + bad + [(2000 + i, t) for i, t in ODD]).withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([(i, 1) for i, _ in good] + [(i, 0) for i, _ in bad[:50]], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs, labels).collect()}
    assert all(kept[i] for i, _ in good) and not any(kept[i] for i, _ in bad) and len(kept) == 708


def test_quality_rules_lose_no_good_document_for_nothing(spark):
    """Repeats and capitals are rare in good documents and mark no bad one, so no rule may cut them."""
    words = lambda i, n: [f"w{i}x{j}" for j in range(n)]
    good = [(i, " ".join(words(i, 60) + (["again and again"] * 5 if i % 100 == 0 else ["NASA"] * (i % 100 == 1) * 2))) for i in range(2000)]
    bad = [(i, " ".join(f"{w}$$" for w in words(i, 60))) for i in range(3000, 3100)]
    labels = spark.createDataFrame([(i, int(i < 3000)) for i, _ in good + bad], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(frame(spark, good + bad).withColumn("lang", F.lit("en")), labels).collect()}
    assert all(kept[i] for i, _ in good) and not any(kept[i] for i, _ in bad)


def test_quality_rules_are_bounded_together(spark):
    """Each of three measures alone would lose 3% of the good documents; all three would lose 9%."""
    odd = ["|", "!!", "$"]
    text = lambda i, mark: " ".join(f"w{i}x{j}{mark}" for j in range(60))
    good = [(i, text(i, odd[i % 100 // 3] if i % 100 < 9 else "")) for i in range(3000)]
    bad = [(i, text(i, odd[i % 3])) for i in range(4000, 4300)]
    labels = spark.createDataFrame([(i, int(i < 4000)) for i, _ in good + bad], "doc_id long, quality int")
    verdict = quality_rules.judge(frame(spark, good + bad).withColumn("lang", F.lit("en")), labels).where("not kept")
    lost, caught = verdict.where("doc_id < 4000").count(), verdict.where("doc_id >= 4000").count()
    assert lost <= 0.05 * 3000 and caught >= 100


def test_quality_scores_on_held_out_documents(spark):
    rng = random.Random(5)
    words = ["stone", "river", "cloud", "green", "table", "window", "paper"]
    rows = [(i, " ".join(w.upper() + "!!" if i % 3 == 0 else w for w in rng.choices(words, k=40))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows], "doc_id long, quality int")
    found = quality_classifier.score_documents(frame(spark, rows + [(5000, None), (5001, "")]), labels, may_learn=F.col("doc_id") < 400).collect()
    assert len(found) == 602 and all(0 <= r.score <= 1 for r in found)
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in found if 400 <= r.doc_id < 600]) > 0.97


def test_quality_scores_tell_words_of_one_form_apart(spark):
    """Good and bad texts have the same forms and common words; only some lower-case words differ."""
    rng = random.Random(6)
    common = [f"{a}{b}" for a in ("stone", "river", "cloud", "green") for b in ("table", "window", "paper", "garden")]
    own = {1: ["careful", "measure", "evidence", "chapter"], 0: ["jackpot", "miracle", "clickbait", "winner"]}
    rows = [(i, " ".join(w if rng.random() < 0.8 else rng.choice(own[int(i % 3 > 0)]) for w in rng.choices(common, k=60))) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows], "doc_id long, quality int")
    found = quality_classifier.score_documents(frame(spark, rows), labels, may_learn=F.col("doc_id") < 600).where("doc_id >= 600").collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in found]) > 0.95


def test_digests_of_a_documents_table(spark, vocabulary, tmp_path):
    """Places and checksums of the written ids, against one running list of all ids."""
    texts = [*ODD, *((i, f"stone {i} river\n\ncloud") for i in range(100, 400))]
    frame(spark, texts).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    every, want = [], {}
    for doc_id, text in texts:
        ids = np.array([*expected_ids(vocabulary, text), 2], "<u4")
        want[doc_id] = (len(every), len(ids), zlib.crc32(ids.tobytes()))
        every += ids.tolist()
    found = token_tables.token_digest(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == want
    for r in packing.packed_documents(spark, str(tmp_path)).collect():
        start, n, _ = want[r.doc_id]
        ids = np.array([*every[start : start + n - 1], 1], "<u4")
        assert r.doc_tokens == n and r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())


def test_missing_and_repeated_ids(spark, vocabulary, tmp_path):
    """Each row is treated by its own text, whether its id is missing, repeated or its own."""
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(None, text), (None, "mail me at bob@example.org"), (5, text), (5, "call +1 (017) 555-7713 now"), (5, text), (7, "other words")]
    docs = frame(spark, rows)
    groups = jaccard_join.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in groups) == [(0, 1, 0), (0, 16, 5), (5, 1, 5), (5, 16, 5), (5, 16, 5), (7, 1, 7)]
    clean = [r.text for r in disclosure.sanitised(docs).collect()]
    assert sorted(clean) == sorted([text, "mail me at [EMAIL]", text, "call [PHONE] now", text, "other words"])
    token_tables.write_tokens(docs, f"{tmp_path}/tokens", vocabulary, end_id=2)
    tokens = token_tables.read_tokens(spark, f"{tmp_path}/tokens")
    ids = sorted([*expected_ids(vocabulary, t), 2] for _, t in rows)
    assert sorted(r.input_ids for r in tokens.join(token_tables.block_starts(tokens), "block").collect()) == ids
    assert packing.pack(docs, vocabulary).agg(F.sum("length")).first()[0] == sum(map(len, ids))
    assert piece_counts.count_pieces(docs, vocabulary).count() == quality_rules.measure(docs).count() == 6
    labels = spark.createDataFrame([(None, 1), (5, None), (7, 1)], "doc_id long, quality int")
    assert quality_classifier.score_documents(docs, labels).count() == quality_rules.judge(docs.withColumn("lang", F.lit(None).cast("string")), labels).count() == 6
    vectors = spark.createDataFrame([(None, [1.0, 0.0]), (0, [1.0, 0.1]), (1, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in nearest.nearest(vectors, F.expr("vec_id % 50 = 0")).collect()] == [(0, 1)]


def test_small_strata_count_together(spark):
    docs = [(i, " ".join(f"w{i}x{j}" + ("$" if i >= 300 else "") for j in range(60)), f"s{i if i >= 300 else 0}") for i in range(900)]
    measured = quality_rules.measure(frame(spark, [d[:2] for d in docs])).join(spark.createDataFrame([(i, s) for i, _, s in docs], "doc_id long, stratum string"), "doc_id")
    labels = spark.createDataFrame([(i, 1) for i, _, _ in docs], "doc_id long, quality int")
    cutoffs = quality_rules.choose_cutoffs(measured, labels, "stratum")
    assert "symbol_rate" not in cutoffs and "bar_rate" in cutoffs


def test_nearest_equal_brute_force(spark):
    x = np.random.default_rng(1).normal(size=(300, 24)).round(2)
    x[7] = x[9] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (950, [0.0] * 24), (1000, [float("nan")] * 24), (1050, [None] * 24)]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.expr("vec_id % 50 = 0")).collect()
    size = np.sqrt((x * x).sum(axis=1))
    for q in range(0, 300, 50):
        score = (x * x[q]).sum(axis=1) / (size * size[q])
        best = sorted((-s, i) for i, s in enumerate(score) if i != q)[:5]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])] == [i for _, i in best]
    assert len(found) == 30
