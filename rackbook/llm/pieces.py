"""SentencePiece encoding and decoding with a unigram model.

A text is cut into pieces of a vocabulary so that the sum of their log scores is highest
(Viterbi).  Pieces are looked up in a double-array trie over UTF-8 bytes.  Words of a
batch advance together as arrays, so the search runs at array speed.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from rackbook.llm.common import in_slices

#: Stands for a space inside pieces.
MARK = "▁"
#: Array cells (words x longest word) searched at once, and words remembered in a task.
CELLS, REMEMBERED = 1 << 21, 200_000
#: Bytes of text encoded at once, and piece ids decoded at once.
PART_BYTES, PART_IDS = 1 << 18, 1 << 17


@dataclass
class Trie:
    """Double array: the child of node n for byte b is base[n] + b + 1 if check there is n."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


@dataclass
class Vocabulary:
    """Pieces as bytes (spaces unmarked), their log scores, and the ids of the 256 single bytes."""

    spelled: list[bytes]
    scores: np.ndarray
    byte_ids: list[int]
    trie: Trie


def build_trie(pieces: dict[bytes, int]) -> Trie:
    keys = sorted(pieces)
    size = 2 * sum(map(len, keys)) + 8192
    base, check, piece = np.full(size, size - 257, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    check[0], low, top = 0, 1, 1
    todo = [(0, 0, len(keys), 0)]
    while todo:
        node, first, last, depth = todo.pop()
        if first < last and len(keys[first]) == depth:
            piece[node] = pieces[keys[first]]
            first += 1
        if first == last:
            continue
        starts = [first] + [i for i in range(first + 1, last) if keys[i][depth] != keys[i - 1][depth]]
        codes = np.array([keys[i][depth] + 1 for i in starts])
        while check[low] >= 0:
            low += 1
        # One child takes the lowest free cell; more take the first gap before the last node that fits all.
        place = low - int(codes[0])
        if len(codes) > 1 or place < 0:
            at = np.arange(max(top - 1024, 0), top + 1)
            place = int(at[(check[at[:, None] + codes] < 0).all(axis=1)][0])
        base[node], check[place + codes] = place, node
        top = max(top, place + int(codes[-1]) + 1)
        todo += [(int(place + c), a, b, depth + 1) for c, a, b in zip(codes, starts, starts[1:] + [last])]
        if top + 4096 > len(check) - 257:
            more = len(check)
            base[base == len(check) - 257] += more
            base = np.pad(base, (0, more), constant_values=2 * more - 257)
            check, piece = (np.pad(x, (0, more), constant_values=-1) for x in (check, piece))
    # Nodes without children point at the free cells kept after the last node.
    base[base == len(check) - 257] = top
    return Trie(base[:top + 257], check[:top + 257], piece[:top + 257])


def load(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file; by default the one in the folder TOKENIZER_DIR names.

    A file made by merging ranks its pieces instead of scoring them; a piece of rank r
    then gets the log score of Zipf's law, -log(r + 2).
    """
    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    n = len(model)
    names, scores = [model.id_to_piece(i) for i in range(n)], np.array([model.get_score(i) for i in range(n)])
    single = {int(names[i][3:5], 16): i for i in range(n) if model.is_byte(i)}
    if len(single) < 256:
        raise ValueError("the vocabulary has no byte pieces to fall back on")
    plain = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    if any(MARK in names[i].lstrip(MARK) or "\n" in names[i] for i in plain):
        raise ValueError("pieces that span words or lines are not supported")
    if scores[plain].min() < -1000:
        scores = -np.log(np.where(scores < -n, n, -scores) + 2.0)
    spelled = [b""] * n
    for i in plain:
        spelled[i] = names[i].replace(MARK, " ").encode()
    for b, i in single.items():
        spelled[i] = bytes([b])
    return Vocabulary(spelled, scores, [single[b] for b in range(256)], build_trie({spelled[i]: i for i in plain}))


def _segment(words: list[bytes], v: Vocabulary) -> list[list[int]]:
    """Best pieces of each word; on equal scores the longer last piece."""
    size = np.array([len(w) for w in words])
    n, m = len(words), int(size.max())
    text = np.frombuffer(b"".join(w.ljust(m, b"\0") for w in words), np.uint8).reshape(n, m)
    best = np.full((n, m + 1), -np.inf)
    last, start = np.full((n, m + 1), -1, np.int32), np.zeros((n, m + 1), np.int32)
    best[:, 0] = 0
    unknown = v.scores.min() - 10
    base, check, piece = v.trie.base, v.trie.check, v.trie.piece
    for s in range(m):
        begun = np.flatnonzero((best[:, s] > -np.inf) & (s < size))
        if not len(begun):
            continue
        rows, node = begun, np.zeros(len(begun), np.int32)
        for e in range(s, m):
            child = base[node] + text[rows, e] + 1
            ok = (check[child] == node) & (e < size[rows])
            rows, node = rows[ok], child[ok]
            if not len(rows):
                break
            p = piece[node]
            total = best[rows, s] + v.scores[p]
            up = (p >= 0) & (total > best[rows, e + 1])
            r = rows[up]
            best[r, e + 1], last[r, e + 1], start[r, e + 1] = total[up], p[up], s
        lead = text[begun, s]  # a character without a piece is spelled in bytes
        e = np.minimum(s + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0), size[begun])
        total = best[begun, s] + unknown
        up = total > best[begun, e]
        best[begun[up], e[up]], last[begun[up], e[up]], start[begun[up], e[up]] = total[up], -1, s
    out = []
    for i, w in enumerate(words):
        ids, e, starts, lasts = [], len(w), start[i], last[i]
        while e:
            s, p = int(starts[e]), int(lasts[e])
            ids += [p] if p >= 0 else [v.byte_ids[b] for b in reversed(w[s:e])]
            e = s
        out.append(ids[::-1])
    return out


#: A marker that stands in the text itself, a line break, or spaces with the word after them.
WORD = re.compile(rf"{MARK}|\n| *[^ \n{MARK}]+| +")


class Encoder:
    """Encodes texts and remembers the pieces of recent words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.known = vocabulary, {}

    def __call__(self, texts: list[str | None]) -> list[list[int] | None]:
        cut = [None if t is None else WORD.findall(" " + t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        known = self.known
        # The marker must come back as itself, not as a space: it is spelled in bytes.
        known[MARK] = [self.vocabulary.byte_ids[b] for b in MARK.encode()]
        new = sorted({w for c in cut if c for w in c if w not in known}, key=len)
        coded = [w.encode() for w in new]
        at = 0
        while at < len(new):
            end = min(len(new), at + max(1, CELLS // (4 * len(new[at]) + 16)))
            while end > at + 1 and (end - at) * len(coded[end - 1]) > CELLS:
                end = at + (end - at) // 2
            known.update(zip(new[at:end], _segment(coded[at:end], self.vocabulary)))
            at = end
        return [None if c is None else [i for w in c for i in known[w]] for c in cut]


def decode_ids(ids: list[int] | None, vocabulary: Vocabulary) -> str | None:
    """The text of piece ids, without the space put before every text."""
    if ids is None:
        return None
    spelled = vocabulary.spelled
    return b"".join([spelled[i] for i in ids]).decode("utf-8", "replace")[1:]


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``docs`` with a column ``ids`` of piece ids, replacing one of that name.

    A null text has null ids, an empty one none.  Characters without a piece become bytes.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(sent.value)
        for b in (part for batch in batches for part in in_slices(batch, text, PART_BYTES)):
            coded = pa.array(encoder(b.column(text).to_pylist()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*b.columns, coded], [*b.schema.names, ids])

    rows = docs.drop(ids)
    return rows.mapInArrow(run, StructType([*rows.schema, StructField(ids, ArrayType(IntegerType()))]))


def decode(coded: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """``coded`` with a column ``text`` spelled from piece ids, replacing one of that name."""
    sent = coded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (part for batch in batches for part in in_slices(batch, ids, PART_IDS)):
            column = b.column(ids)
            every, ends = column.values.to_numpy(), column.offsets.to_numpy()
            told = pa.array([decode_ids(every[s:e].tolist(), sent.value) if known else None for s, e, known in
                             zip(ends, ends[1:], column.is_valid().to_pylist())], pa.string())
            yield pa.RecordBatch.from_arrays([*b.columns, told], [*b.schema.names, text])

    rows = coded.drop(text)
    return rows.mapInArrow(run, StructType([*rows.schema, StructField(text, StringType())]))
