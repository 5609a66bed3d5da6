"""Ranked search of texts for the words of given items, without an index of the texts.

The terms of all items form one Aho-Corasick automaton with a space on both ends of each
term, so that only whole words match.  It runs over every text and counts the uses of all
terms at once; each use leads to the items that hold the term.  Texts are read twice: once
for the statistics of the corpus, once to score them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackbook.llm.common import staged

#: Bytes of item texts in one automaton, and scores (texts x items) held at once.
ITEM_BYTES, SCORES = 8 << 20, 1 << 20
#: For each byte: A-Z in lower case, digits, other letters and bytes of non-ASCII characters as they are, the rest a space.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))


def spaced(text: bytes) -> bytes:
    """The terms of a UTF-8 text with a space on both ends of each."""
    return b" " + text.translate(WORDS) + b" "


@dataclass
class Items:
    """The terms of some items as an automaton; items of term t are ``items[first[t]:first[t + 1]]``."""

    automaton: ahocorasick.Automaton
    first: np.ndarray
    items: np.ndarray
    n_items: int

    @classmethod
    def of(cls, terms_of_items: list[set[bytes]]) -> Items:
        holders: dict[bytes, list[int]] = {}
        for i, terms in enumerate(terms_of_items):
            for t in terms:
                holders.setdefault(t, []).append(i)
        automaton = ahocorasick.Automaton()
        for i, t in enumerate(holders):
            automaton.add_word(f" {t.decode('latin-1')} ", i)  # one character for each byte
        automaton.make_automaton()
        return cls(automaton, np.cumsum([0, *map(len, holders.values())]),
                   np.array([i for h in holders.values() for i in h], np.int64), len(terms_of_items))

    def uses(self, text: bytes) -> Counter:
        """How often each term stands in a spaced text."""
        return Counter([t for _, t in self.automaton.iter(text.decode("latin-1"))] if len(self.automaton) else ())


def statistics(texts: DataFrame, items) -> tuple[int, int, dict[int, int]]:
    """Texts with a term, their terms with repeats, and for each term of the items the texts that hold it.

    The driver gets one row for each term of the items, which ``ITEM_BYTES`` bounds.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for b in batches:
            for t in b.column("text").to_pylist():
                if t and (n := len((t := spaced(t)).split())):
                    held.update({-1: 1, -2: n})
                    held.update(items.value.uses(t).keys())
        yield pa.RecordBatch.from_pydict({"term": pa.array(list(held), pa.int64()), "n": pa.array(list(held.values()), pa.int64())})

    counts = dict(texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return counts.pop(-1, 0), counts.pop(-2, 0), counts


class Best:
    """The best ``k`` texts of each item so far; on equal scores those with the smaller key."""

    def __init__(self, n_items: int, k: int) -> None:
        self.k, self.floor = k, np.ones(n_items, np.int64)
        self.item, self.key, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, keys: np.ndarray, scores: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.floor)
        if not len(row):
            return
        item, key, score = (np.concatenate(x) for x in (
            (self.item, item), (self.key, keys[row]), (self.score, scores[row, item])))
        order = np.lexsort((key, -score, item))
        item, key, score = item[order], key[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        full = place == self.k - 1
        self.floor[item[full]] = score[full]
        kept = place < self.k
        self.item, self.key, self.score = item[kept], key[kept], score[kept]


def ranked(texts: DataFrame, terms_of_items: list[set[bytes]], k: int) -> DataFrame:
    """(item, key, score): the best ``k`` of ``texts`` (key, text) in each task for each item, by its place in the list."""
    sent = texts.sparkSession.sparkContext.broadcast(Items.of(terms_of_items))
    n_texts, n_terms, holders = statistics(texts, sent)
    weight = np.zeros(len(sent.value.first) - 1, np.int64)
    for t, n in holders.items():
        weight[t] = floor(1000 * log((2 * n_texts + 2) / (2 * n + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: Items = sent.value
        best, at_once = Best(items.n_items, k), max(1, SCORES // max(items.n_items, 1))
        for b in (b.slice(i, at_once) for b in batches for i in range(0, b.num_rows, at_once)):
            length, uses = np.zeros(b.num_rows, np.int64), []
            for i, t in enumerate(b.column("text").to_pylist()):
                t = spaced(t or b"")
                length[i] = len(t.split())
                uses += [(i, term, n) for term, n in items.uses(t).items()]
            if not uses:
                continue
            row, term, n = np.array(uses, np.int64).T
            damped = 50 + 50 * length * n_texts // n_terms
            part = weight[term] * (1_000_000_000 * n // (1000 * n + 20 * damped[row]))
            held = items.first[term + 1] - items.first[term]
            place = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
            scores = np.zeros((b.num_rows, items.n_items), np.int64)
            np.add.at(scores, (np.repeat(row, held), items.items[np.repeat(items.first[term], held) + place]), np.repeat(part, held))
            best.add(b.column("key").to_numpy(), scores)
        yield pa.RecordBatch.from_pydict({c: pa.array(getattr(best, c)) for c in ("item", "key", "score")})

    return texts.filter("key IS NOT NULL").mapInArrow(score, "item long, key long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text",
           item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item, rank, key, score): for each item the ``k`` texts that match its words best, best first.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower case.  Rare
    terms weigh more, repeats and long texts less (BM25 with k1 = 2 and b = 0.5, in whole
    numbers).  ``key`` is a whole number; on equal scores the smaller one comes first.  Items
    go through the texts in blocks of about ``ITEM_BYTES``.

    Texts without a term, or null, match nothing; one without a key counts in the statistics
    and is not listed.  Repeated rows are texts of their own.  Rows of one item add up to
    all their terms.  An item that matches nothing has no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    asked = items.select(F.col(item).alias("item_id"), F.coalesce(F.col(item_text).cast("binary"), F.lit(b"")).alias("text"))
    blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    found = []
    for block in range(blocks):
        terms: dict[object, set[bytes]] = {}
        for i, t in asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            terms.setdefault(i, set()).update(spaced(bytes(t)).split())
        names = spark.createDataFrame(list(enumerate(terms)), f"item long, `{item}` {asked.schema[0].dataType.simpleString()}")
        best = staged(ranked(texts, list(terms.values()), k), "search-results")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "key")
        found.append(best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                     .join(F.broadcast(names), "item").select(item, "rank", F.col("key").alias(key), "score"))
    return reduce(DataFrame.unionByName, found)
