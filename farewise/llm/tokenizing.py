"""Token ids of whole texts, computed inside Spark tasks.

A byte-level vocabulary treats a text as a row of pieces, most of which begin at
a space.  Where no space stands next to other white space, cutting before every
space gives parts that are encoded alone exactly as within the text.  So each
distinct part is encoded once per task and its ids are put together with array
operations.  Texts with other white space
or the name of a special token are encoded whole.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Parts whose ids a Python worker keeps.  Parts beyond these are encoded again when they recur.
KEPT_PARTS = 400_000
#: Bytes of text encoded at once: each distinct part of a slice is looked up once.
SLICE_BYTES = 4 << 20
#: Parts encoded as one string: enough to save calls, few enough to stay in the processor's cache.
JOINED = 200

_SPACE = r"[\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]"


class Encoder:
    """Encodes Arrow string arrays with a byte-level vocabulary file of the ``tokenizers`` library.

    ``encode`` gives for each text the ids that the library's ``encode(text,
    add_special_tokens=False)`` gives: no token is added, and the name of a special
    token in a text becomes that token.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.n_bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)], dtype=np.int64)
        with open(path, encoding="utf-8") as file:
            kind = json.load(file).get("pre_tokenizer") or {}
        self.by_parts = kind.get("type") == "ByteLevel" and kind.get("use_regex", True) and not kind.get("add_prefix_space", True)
        self.parts: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=np.uint32).tobytes() for x in found]

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of parts that begin with a space; parts without white space at the end are encoded joined."""
        out: list[bytes] = [b""] * len(parts)
        plain = [i for i, p in enumerate(parts) if len(p) > 1 and not p[-1].isspace()]
        alone = sorted(set(range(len(parts))) - set(plain))
        for i, ids in zip(alone, self._whole([parts[i] for i in alone])):
            out[i] = ids
        if plain:
            words = [parts[i] for i in plain]
            joined = ["".join(words[first : first + JOINED]) for first in range(0, len(words), JOINED)]
            ids = np.concatenate([np.array(x.ids, dtype=np.uint32) for x in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
            ends = np.cumsum([len(w) if w.isascii() else len(w.encode()) for w in words])
            cuts = 4 * (np.searchsorted(np.cumsum(self.n_bytes[ids]), ends) + 1)
            every, before = ids.tobytes(), 0
            for i, cut in zip(plain, cuts.tolist()):
                out[i] = every[before:cut]
                before = cut
        return out

    def _lookup(self, parts: list[str]) -> list[bytes]:
        found = [self.parts.get(p) for p in parts]
        new = [i for i, x in enumerate(found) if x is None]
        if new:
            words = [parts[i] for i in new]
            spaced = [k for k, w in enumerate(words) if w[:1] == " "]
            other = [k for k, w in enumerate(words) if w[:1] != " "]
            for chosen, how in ((spaced, self._encode_parts), (other, self._whole)):
                for k, ids in zip(chosen, how([words[k] for k in chosen])):
                    found[new[k]] = ids
                    if len(self.parts) < KEPT_PARTS:
                        self.parts[words[k]] = ids
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(starts, ids)``: text ``i`` has ``ids[starts[i]:starts[i + 1]]``.  NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        n = len(texts)
        cuttable = np.full(n, self.by_parts)
        if self.by_parts:
            cuttable = ~pc.match_substring_regex(texts, f"{_SPACE} |  | {_SPACE}| $").to_numpy(zero_copy_only=False)
            for name in self.special:
                cuttable &= ~pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        whole = np.flatnonzero(~cuttable)
        cut = np.flatnonzero(cuttable)
        lists = pc.split_pattern(texts.take(pa.array(cut)), " ")
        lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        firsts = np.cumsum(lengths) - lengths
        coded = lists.flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        head = lists.flatten().take(pa.array(firsts)).dictionary_encode() if len(cut) else pa.array([], pa.string()).dictionary_encode()
        later = [" " + w for w in coded.dictionary.to_pylist()]
        # Only words that stand after a space need their spaced form.
        used = np.ones(len(codes), dtype=bool)
        used[firsts] = False
        needed = np.zeros(len(later), dtype=bool)
        needed[codes[used]] = True
        at = np.flatnonzero(needed)
        ids: list[bytes] = [b""] * len(later)
        for i, x in zip(at.tolist(), self._lookup([later[i] for i in at.tolist()])):
            ids[i] = x
        codes[firsts] = len(later) + head.indices.to_numpy(zero_copy_only=False)
        ids += self._lookup(head.dictionary.to_pylist())
        codes_of = [codes[a : a + k] for a, k in zip(firsts.tolist(), lengths.tolist())]
        if len(whole):
            base = len(ids)
            ids += self._whole(texts.take(pa.array(whole)).to_pylist())
            every: list = [None] * n
            for i, c in zip(cut.tolist(), codes_of):
                every[i] = c
            for k, i in enumerate(whole.tolist()):
                every[i] = np.array([base + k])
            codes_of = every
            codes = np.concatenate(codes_of) if n else codes
            lengths = np.array([len(c) for c in codes_of], dtype=np.int64)
        table = np.frombuffer(b"".join(ids), dtype=np.uint32)
        size = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        begin = np.cumsum(size) - size
        each = size[codes]
        ends = np.concatenate([[0], np.cumsum(each)])
        starts = ends[np.concatenate([[0], np.cumsum(lengths)])]
        out = np.empty(int(ends[-1]), dtype=np.uint32)
        for a in range(0, len(codes), 1_000_000):  # in pieces, as the index arrays are larger than the ids
            b = min(len(codes), a + 1_000_000)
            shift = np.repeat(begin[codes[a:b]] - (ends[a:b] - ends[a]), each[a:b])
            out[ends[a] : ends[b]] = table[shift + np.arange(len(shift))]
        return starts, out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, made once in each Python worker."""
    return Encoder(path)
