"""Personal data in texts, and the words that give it away.

Patterns find the personal data itself: e-mail addresses, IP addresses, card
numbers and phone numbers.  Each distinct value is a protected entity.  All words
of the documents that mention it are then weighed over the whole corpus: a word
discloses an entity when seeing the word makes the entity much more likely,
measured as pointwise mutual information against the information that the entity
itself carries.  A disclosing word is marked wherever it stands in those documents.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewise.llm.words import grown, text_slices, work_table

KINDS = ("email", "ip", "card", "phone")
#: What replaces a span in a sanitised text; a disclosing word becomes a general term.
MASKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[TERM]"}
#: Bits of the filters for words to count over the corpus, and for texts with copies.
WORD_BITS = 1 << 23

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_WORD = re.compile(r"[^ \t-\r]+")
_LETTER = re.compile(r"[^\W\d_]")


def _emails(text: str) -> list[tuple[int, int]]:
    """Each ``@`` with the longest name before it; linear in the text, unlike one pattern for all."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_personal_data(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all personal data: by kind as in ``KINDS``, then by place, in code points."""
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, m.start(), m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := "".join(_DIGITS.findall(m[0]))) <= 19 and luhn(digits):
            found.append((2, m.start(), m.end()))
    found += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.findall(m[0])) <= 15]
    return found


def _term(word: str) -> str:
    return word.strip(".,;:!?\"'()[]=|").lower()


def _entities(text: str, spans: list[tuple[int, int, int]]) -> list[str]:
    """The distinct values of the spans, each with its kind."""
    return sorted({f"{KINDS[k]}:{text[a:b].lower() if k < 2 else ''.join(_DIGITS.findall(text[a:b]))}" for k, a, b in spans})


def _places(text: str, spans: list[tuple[int, int, int]]) -> dict[str, list[tuple[int, int]]]:
    """All places of each term of the text, lower-cased, outside all spans."""
    taken = sorted((a, b) for _, a, b in spans)
    starts, ends = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
    found: dict[str, list[tuple[int, int]]] = {}
    for m in _WORD.finditer(text):
        word, a, b = m[0], m.start(), m.end()
        term = _term(word)
        before = bisect_left(starts, b)
        if len(term) >= 3 and (_LETTER.search(term) or len(term) >= 5) and not (before and ends[before - 1] > a):
            same = len(word.lower()) == len(word)
            at = a + word.lower().find(term) if same else a
            found.setdefault(term, []).append((at, at + len(term) if same else b))
    return found


_FOUND = "doc_id long, text_hash long, row long, spans array<string>, entities array<string>, words array<struct<term:string,places:array<struct<start:int,end:int>>>>"


def _found(batches):
    row = TaskContext.get().partitionId() << 33
    place = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    kind = pa.list_(pa.struct([("term", pa.string()), ("places", pa.list_(place))]))
    for part in text_slices(batches):
        maybe = pc.match_substring_regex(part.column("text"), "[0-9@]").to_pylist()
        spans, entities, words = [], [], []
        for text, look in zip(part.column("text"), maybe):
            found = find_personal_data(text := text.as_py()) if look else []
            spans.append([f"{KINDS[k]}:{a}:{b}" for k, a, b in found])
            entities.append(_entities(text, found))
            words.append([{"term": t, "places": [{"start": a, "end": b} for a, b in at]} for t, at in _places(text, found).items()] if found else [])
        rows = np.arange(row, row + part.num_rows)
        row += part.num_rows
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("text_hash"), pa.array(rows), pa.array(spans, pa.list_(pa.string())), pa.array(entities, pa.list_(pa.string())), pa.array(words, kind)],
            ["doc_id", "text_hash", "row", "spans", "entities", "words"],
        )


def _filter(numbers: DataFrame) -> np.ndarray:
    """``WORD_BITS`` bits, of which those at the values of column ``at`` are set."""
    blocks = numbers.groupBy(F.expr("at div 32768").alias("block")).agg(F.expr("bitmap_construct_agg(at % 32768)").alias("bits")).collect()
    bits = np.zeros(WORD_BITS // 8, dtype=np.uint8)
    for b in blocks:
        bits[b["block"] * 4096 : (b["block"] + 1) * 4096] = np.frombuffer(bytes(b["bits"]), dtype=np.uint8)
    return bits


def _counted(wanted: np.ndarray, repeated: np.ndarray):
    """Texts that each term is in; for a text that may have copies, a row of its own with the text's hash."""

    def run(batches):
        for part in text_slices(batches):
            counts: dict[tuple[str, int | None], int] = {}
            for text, key in zip(part.column("text"), part.column("text_hash").to_pylist()):
                at = key % WORD_BITS
                copied = repeated[at >> 3] >> (at & 7) & 1
                for term in {_term(word) for word in set(_WORD.findall(text.as_py()))}:
                    at = crc32(term.encode()) % WORD_BITS
                    if wanted[at >> 3] >> (at & 7) & 1:
                        own = (term, key if copied else None)
                        counts[own] = 1 if copied else counts.get(own, 0) + 1
            yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in counts], pa.string()), pa.array([k for _, k in counts], pa.int64()), pa.array(counts.values(), pa.int64())], ["term", "text_hash", "n"])

    return run


def disclosing_terms(found: DataFrame, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(text_hash, term)`` pairs: terms of a text that give away ``threshold`` or more of the information of an entity in it.

    Entities of a single text are judged too.  As few texts prove little, the
    estimate is smoothed: each term counts as seen in one more text, which has the
    entity as often as any text, and the gain shrinks by ``n / (n + 0.5)`` for ``n``
    texts with both.  A term beside an entity once must therefore be very rare.
    All counts are of different texts, so copies change nothing.

    Any text has rare words, and beside an entity they all look telling.  So a term must
    also stand out: where ``m`` terms of its form (words of letters, or names and codes
    with other characters) go with the entity as often, each has log2(m) bits less.
    """
    texts = work_table(found.where("size(entities) > 0").select("text_hash", "entities", F.col("words.term").alias("terms")).dropDuplicates(["text_hash"]))
    mentions = texts.select("text_hash", F.explode("entities").alias("entity"))
    # Entities found in the same texts have the same counts, so they are judged as one.
    groups = mentions.groupBy("entity").agg(F.count("*").alias("n_entity"), F.bit_xor(F.xxhash64("text_hash")).alias("group"))
    members = work_table(mentions.join(groups, "entity").select("text_hash", "group", "n_entity").distinct())
    terms = members.join(texts, "text_hash").select("text_hash", "group", "n_entity", F.explode("terms").alias("term"))
    pairs = terms.groupBy("group", "n_entity", "term").agg(F.count("*").alias("n_both"))
    wanted = _filter(texts.select(F.explode("terms").alias("term")).select(F.expr(f"crc32(cast(term as binary)) % {WORD_BITS}").alias("at")))
    repeated = _filter(found.groupBy("text_hash").count().where("count > 1").select(F.expr(f"pmod(text_hash, {WORD_BITS})").alias("at")))
    common = docs.select("text", "text_hash").mapInArrow(_counted(wanted, repeated), "term string, text_hash long, n long")
    common = common.groupBy("term", "text_hash").agg(F.sum("n").alias("n")).groupBy("term").agg(F.expr("sum(if(text_hash is null, n, 1))").alias("n_term"))
    total = max(1, found.select("text_hash").distinct().count())
    gain = f"n_both / (n_both + 0.5D) * log2((n_both + n_entity / {total}D) / (n_term + 1) / (n_entity / {total}D))"
    telling = pairs.join(common, "term").withColumn("gain", F.expr(gain)).withColumn("least", F.expr(f"{threshold} * log2({total}D / n_entity)"))
    telling = telling.where("gain > 0 and gain >= least").withColumn("plain", F.expr(r"term rlike '^\\p{L}+$'"))
    alike = telling.groupBy("group", "n_entity", "plain", "n_both").agg(F.count("*").alias("same"))
    alike = alike.withColumn("m", F.expr("sum(same) over (partition by group, n_entity, plain order by n_both desc)")).drop("same")
    judged = telling.join(grown(alike), ["group", "n_entity", "plain", "n_both"]).where("gain - log2(m) >= least")
    return terms.join(judged, ["group", "n_entity", "term"], "left_semi").select("text_hash", "term").distinct()


def personal_spans(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """All personal data of every whole text: ``doc_id``, ``text_hash``, ``spans`` and ``term_spans``, as ``kind:start:end`` in code points.

    One row for each row of ``docs(doc_id, text)``; a NULL or empty text has no
    spans.  ``spans`` come by kind as in ``KINDS``, then by start; ``term_spans``
    are all words of the text that disclose an entity mentioned in it, by start.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    found = work_table(docs.mapInArrow(_found, _FOUND))
    terms = disclosing_terms(found, docs, threshold)
    words = found.select("row", "text_hash", F.explode("words").alias("w")).select("row", "text_hash", "w.*")
    extra = words.join(terms, ["text_hash", "term"]).groupBy("row").agg(F.sort_array(F.flatten(F.collect_list("places"))).alias("s"))
    extra = extra.select("row", F.expr("transform(s, x -> concat('term:', x.start, ':', x.end))").alias("term_spans"))
    return found.select("doc_id", "text_hash", "row", "spans").join(grown(extra), "row", "left").select("doc_id", "text_hash", "spans", F.coalesce("term_spans", F.array().cast("array<string>")).alias("term_spans"))


def _masked(batches):
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text"), batch.column("__spans")):
            text, parts, done = text.as_py(), [], 0
            places = [(int(a), -int(b), kind) for kind, a, b in (s.split(":") for s in spans.as_py() or ())]
            for start, end, kind in sorted(places):
                if start >= done:
                    parts += [text[done:start], MASKS[kind]]
                    done = -end
                elif -end > done:  # overlapping data is removed to its end
                    done = -end
            out.append(text if text is None or not parts else "".join([*parts, text[done:]]))
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(out, pa.string())).drop_columns(["__spans"])


def sanitised(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` with personal data and disclosing words in ``text`` replaced by general terms; other columns stay.

    Rows that repeat a ``doc_id`` or have none are each treated by their own text.
    """
    spans = personal_spans(docs, threshold).select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.concat("spans", "term_spans").alias("__spans")
    )
    spans = spans.where("size(__spans) > 0").dropDuplicates(["__id", "__hash"])
    own = F.col("doc_id").cast("long").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash"))
    return docs.join(grown(spans), own, "left").select(*docs.columns, "__spans").mapInArrow(_masked, docs.schema)


def document_spans(spark, location: str) -> DataFrame:
    """Personal data in every document of the ``documents`` table, with counts and a digest of the pattern matches."""
    found = personal_spans(spark.read.parquet(f"{location}/documents.parquet"))
    counts = [F.expr(f"cast(size(filter(spans, s -> startswith(s, '{k}:'))) as long)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.array_join("spans", ","), 256).alias("base_sha256"), F.array_join(F.concat("spans", "term_spans"), ",").alias("spans"))
