"""Byte-pair encoding and decoding with the vocabulary file of a byte-level tokenizer.

All different words of a batch form one doubly linked list of symbols, at first one for
each byte.  A priority queue holds the merges of neighbours by rank with the places where
they apply; the best merge is done at all its places at once, except where a symbol has
been merged with another since.  Decoding joins the byte strings of the vocabulary.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from rackbook.llm.common import in_slices

#: Bytes of text cut into words at once, and bytes of text whose words are merged at once.
CUT, MERGED = 1 << 20, 6 << 20
#: Kinds of characters; EDGE stands for the end of a text.
WHITE, LETTER, DIGIT, SIGN, EDGE = range(5)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the file: printable ones for themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, SIGN, np.uint8)
    every = "".join(map(chr, range(0xD800))) + "".join(map(chr, range(0xE000, 0x110000)))
    for kind, pattern in ((WHITE, r"\s+"), (LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+")):
        for run in regex.findall(pattern, every):
            kinds[ord(run[0]):ord(run[-1]) + 1] = kind
    return kinds


@dataclass
class Vocabulary:
    """Merges by rank (left, right and new id), ids of the single bytes, bytes of each id, and ids of whole strings."""

    left: np.ndarray
    right: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray
    spelled: pa.Array
    whole: dict[bytes, int]
    kinds: np.ndarray

    def __post_init__(self) -> None:
        pairs = self.left.astype(np.int64) << 32 | self.right
        self.by_pair = np.argsort(pairs)
        self.pairs = pairs[self.by_pair]
        # A new symbol can only take part in later merges, so all places of a merge can be done together.
        made = np.full(len(self.spelled), -1)
        made[self.merged] = np.arange(len(self.merged))
        if (np.maximum(made[self.left], made[self.right]) >= np.arange(len(self.merged))).any():
            raise ValueError("a merge comes before the merge that makes its symbols")

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each two ids, -1 if there is none."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.by_pair[at], -1)


def load(path: str | None = None) -> Vocabulary:
    """Read a tokenizer's JSON file; by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        file = json.load(f)
    model, added, first = file["model"], file["added_tokens"], file["pre_tokenizer"]
    if (model["type"], first["type"], first["add_prefix_space"], file["normalizer"]) != ("BPE", "ByteLevel", False, None):
        raise ValueError("only byte-level vocabularies of unchanged texts are supported")
    if any(t[flag] for t in added for flag in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added strings that depend on the text around them are not supported")
    ids, letters = model["vocab"], byte_letters()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    byte_of = {c: b for b, c in enumerate(letters)}
    spelled = [b""] * (max([*ids.values(), *(t["id"] for t in added)]) + 1)
    for name, i in ids.items():
        spelled[i] = bytes(map(byte_of.__getitem__, name))
    for t in added:
        spelled[t["id"]] = t["content"].encode()
    merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32).reshape(-1, 3).T
    return Vocabulary(*merges, np.array([ids[c] for c in letters], np.int32), pa.array(spelled, pa.binary()),
                      {t["content"].encode(): t["id"] for t in added}, character_kinds())


def _array(kind: pa.DataType, data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def cut_words(texts: list[bytes], vocabulary: Vocabulary) -> tuple[pa.Array, np.ndarray]:
    """The words of UTF-8 texts, one after the other, and how many each text has.

    A word is a run of letters, of digits or of signs, with a space before it if there is
    one; a short ending after an apostrophe (as in she's); or the rest of a run of white
    space.  The vocabulary's added strings are words wherever they stand.
    """
    data = b"".join(texts)
    codes = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
    if not len(codes):
        return pa.array([], pa.binary()), np.zeros(len(texts), np.int64)
    width = 1 + (codes >= 0x80).astype(np.int32) + (codes >= 0x800) + (codes >= 0x10000)
    byte_at = np.concatenate([[0], np.cumsum(width, dtype=np.int32)])
    ends = np.cumsum([0, *map(len, texts)])
    whole = re.compile(b"|".join(map(re.escape, sorted(vocabulary.whole, key=len, reverse=True))) or b"(?!)")
    added = [(at + m.start(), at + m.end()) for at, t in zip(ends.tolist(), texts) for m in whole.finditer(t)] if whole.search(data) else []
    edges = np.searchsorted(byte_at, np.union1d(ends, np.array(added, np.int64).ravel()))

    kind = vocabulary.kinds[codes]
    before, after = np.roll(kind, 1), np.roll(kind, -1)
    before[edges[:-1]], after[edges[1:] - 1] = EDGE, EDGE
    space = np.roll(codes == 0x20, 1) & (before != EDGE)
    start = (kind != before) & ((kind == WHITE) | ~space)
    start |= (kind == WHITE) & (after != WHITE) & (after != EDGE)
    # Endings after an apostrophe: one of s, t, m, d, or re, ve, ll.
    at = np.flatnonzero((codes == ord("'")) & start & (after == LETTER))
    one, two = codes[at + 1], codes[np.minimum(at + 2, len(codes) - 1)]
    short = np.isin(one, [*map(ord, "stmd")])
    long = (after[at + 1] != EDGE) & (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
    start[at[short | long] + 1] = False
    start = np.append(start, [False] * 3)
    start[at[short] + 2] = start[at[long] + 3] = True
    for first, end in np.searchsorted(byte_at, added).tolist() if added else ():
        start[first + 1:end] = False
    starts = np.flatnonzero(start[:len(codes)])
    counts = np.diff(np.searchsorted(starts, np.searchsorted(byte_at, ends)))
    return _array(pa.binary(), data, np.append(byte_at[starts], byte_at[-1])), counts


def merge_words(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Token ids of each word."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
    n = int(ends[-1] - ends[0])
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    # Place n stands for "no symbol" beyond both ends of each word.
    symbols = np.append(vocabulary.byte_ids[data], np.int32(-1))
    before, after = np.arange(-1, n, dtype=np.int32), np.arange(1, n + 2, dtype=np.int32)
    before[ends[:-1]], after[ends[1:] - 1], before[n], after[n] = n, n, n, n
    queue: list[int] = []
    places: defaultdict[int, list[np.ndarray]] = defaultdict(list)

    def add(at: np.ndarray) -> None:
        rank = vocabulary.ranks(symbols[at], symbols[after[at]])
        at, rank = at[rank >= 0], rank[rank >= 0]
        order = np.argsort(rank, kind="stable")
        at, rank = at[order], rank[order]
        cuts = np.flatnonzero(np.diff(rank, prepend=-1, append=-1)) if len(rank) else []
        for first, end in zip(cuts, cuts[1:]):
            if (r := int(rank[first])) not in places:
                heappush(queue, r)
            places[r].append(at[first:end])

    add(np.arange(n, dtype=np.int32))
    while queue:
        r = heappop(queue)
        at = np.sort(np.concatenate(places.pop(r)))
        at = at[np.diff(at, prepend=-1) > 0]
        at = at[(symbols[at] == vocabulary.left[r]) & (symbols[after[at]] == vocabulary.right[r])]
        if vocabulary.left[r] == vocabulary.right[r]:  # of a row of equal symbols, every second pair
            place = np.arange(len(at))
            follows = np.append(False, after[at[:-1]] == at[1:])
            at = at[(place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0]
        gone = after[at]
        symbols[at], symbols[gone] = vocabulary.merged[r], -1
        after[at] = after[gone]
        before[after[at]] = at
        add(np.concatenate([before[at], at]))
    first = ends[:-1]
    for string, i in vocabulary.whole.items():
        if (at := pc.index(words, pa.scalar(string, pa.binary())).as_py()) >= 0:
            symbols[ends[at]:ends[at + 1]] = -1
            symbols[first[at]] = i
    kept = symbols[:n] >= 0
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(kept, dtype=np.int32))[ends], symbols[:n][kept])


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Token ids of each text; null for null."""
    words, counts = [], [np.zeros(1, np.int64)]
    for part in in_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", CUT):
        found, n = cut_words([t or b"" for t in part.column(0).cast(pa.binary()).to_pylist()], vocabulary)
        words.append(found.dictionary_encode())
        counts.append(n)
    words = pa.chunked_array(words, pa.dictionary(pa.int32(), pa.binary())).unify_dictionaries()
    coded = merge_words(words.chunk(words.num_chunks - 1).dictionary, vocabulary)
    found = coded.take(pa.concat_arrays([c.indices for c in words.chunks]))
    ends = found.offsets.to_numpy()[np.cumsum(np.concatenate(counts))]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.values, mask=texts.is_null())


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with a column ``ids`` of token ids, replacing one of that name.

    A null text has null ids, an empty one none.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (part for batch in batches for part in in_slices(batch, text, MERGED)):
            yield pa.RecordBatch.from_arrays([*b.columns, encode_texts(b.column(text), sent.value)], [*b.schema.names, ids])

    rows = docs.drop(ids)
    return rows.mapInArrow(run, StructType([*rows.schema, StructField(ids, ArrayType(IntegerType()))]))


def decode_ids(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The text of each list of token ids; bytes that are no UTF-8 become U+FFFD."""
    spelled = vocabulary.spelled.take(ids.flatten())
    lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    ends = np.frombuffer(spelled.buffers()[1], np.int32)[np.append(0, np.cumsum(lengths))]
    told = _array(pa.binary(), spelled.buffers()[2] or b"", ends)
    try:
        told = told.cast(pa.string())
    except pa.ArrowInvalid:
        told = pa.array([t.decode("utf-8", "replace") for t in told.to_pylist()], pa.string())
    return pc.if_else(ids.is_valid(), told, pa.scalar(None, pa.string()))


def decode(coded: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``coded`` with a column ``text`` spelled from token ids, replacing one of that name.

    Null ids give null.  Bytes that are no UTF-8, as after a cut within a character, become U+FFFD.
    """
    sent = coded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns, decode_ids(b.column(ids), sent.value)], [*b.schema.names, text])

    rows = coded.drop(text)
    return rows.mapInArrow(run, StructType([*rows.schema, StructField(text, StringType())]))
