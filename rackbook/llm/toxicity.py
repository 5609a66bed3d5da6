"""Toxicity scores from words that toxic texts use far more often than ordinary ones.

Each class, toxic and ordinary, has a model that spells words letter by letter from their
start, with absolute discounting.  What a class has rarely seen is smoothed by backoff
counts that both share, so it says nothing about the class; words that toxic documents
use far more often do, also in new inflections.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackbook.llm.common import broadcast_if_small, is_small, staged

LETTERS = re.compile(r"[^\W\d_]+")
#: Distinct beginnings counted in a task before it passes them on.
FLUSH = 400_000
#: Words and texts indexed together before a task passes them on; places of texts take 16 bits.
INDEXED_WORDS, INDEXED_TEXTS = 2_000_000, 1 << 16


def beginnings(word: str, longest: int) -> list[str]:
    """All beginnings of a word up to ``longest`` letters; ``$`` marks its end."""
    word += "$"
    return [word[:n] for n in range(1, min(len(word), longest) + 1)]


def fit(docs: DataFrame, text: str = "text", toxic: str = "toxic", longest: int = 9,
        min_docs: int = 3) -> dict[str, DataFrame]:
    """The learned tables: ``steps`` has (start, step) for word beginnings found in toxic documents.

    A step is what the last letter adds to the log-likelihood ratio (toxic to ordinary) of
    its word.  Counts come from every row with a text and a class.  ``min_docs`` documents
    are taken off each count, whatever the corpus size; the shared counts stand in for them.
    The table grows with the corpus and is stored, not gathered.  Without documents of both
    classes nothing is learned.
    """
    rows = docs.filter(F.col(text).isNotNull() & F.col(toxic).isNotNull()).select(
        F.col(text).alias("text"), (F.col(toxic) == 1).alias("toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())

        def out() -> pa.RecordBatch:
            keys = list(seen[0].keys() | seen[1].keys())
            table = pa.RecordBatch.from_pydict({
                "start": pa.array(keys, pa.string()), "ordinary": pa.array([seen[0][k] for k in keys], pa.int64()),
                "toxic": pa.array([seen[1][k] for k in keys], pa.int64())})
            for c in seen:
                c.clear()
            return table

        for b in batches:
            for t, y in zip(b["text"].to_pylist(), b["toxic"].to_pylist()):
                seen[y].update({p for w in set(LETTERS.findall(t.lower())) for p in beginnings(w, longest)})
                seen[y][""] += 1
                if len(seen[0]) + len(seen[1]) > FLUSH:
                    yield out()
        yield out()

    counts = staged(rows.mapInArrow(count, "start string, ordinary long, toxic long")
                    .groupBy("start").agg(F.sum("ordinary").alias("o"), F.sum("toxic").alias("t")), "word-starts")
    whole = counts.filter("start = ''").first()
    if not whole or not whole["t"] or not whole["o"]:
        return {}
    letters = counts.filter("start <> ''").withColumn("context", F.expr("left(start, length(start) - 1)"))
    kept = lambda c: F.greatest(F.col(c) - min_docs, F.lit(0))  # noise below the discount
    totals = letters.groupBy("context").agg(F.sum("t").alias("all_t"), F.sum("o").alias("all_o"),
                                            F.sum(kept("t")).alias("kept_t"), F.sum(kept("o")).alias("kept_o"))
    shared = (F.col("t") + F.col("o")) / (F.col("all_t") + F.col("all_o"))

    def p(c: str):
        total = F.greatest(F.col(f"all_{c}"), F.lit(1))
        return kept(c) / total + (1 - F.col(f"kept_{c}") / total) * shared

    steps = letters.filter(F.col("t") > min_docs).join(totals, "context")
    return {"steps": staged(steps.select("start", F.log(p("t") / p("o")).alias("step")), "word-steps")}


def indexed(rows: DataFrame, longest: int) -> DataFrame:
    """An index of the words of ``rows``, whose last column is the text; stored.

    Each row comes back without its text, with an ``id`` and its number of words ``n``.
    Besides, there are rows with a ``word`` (its longest beginning): the texts at ``places``
    after ``id`` hold it, one place for each use.  A common word has one row per
    ``INDEXED_WORDS`` words, not one per text.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        known: defaultdict[str, int] = defaultdict()
        known.default_factory = known.__len__
        used, sizes, schema = array("i"), array("i"), None

        def words() -> pa.RecordBatch:
            of = np.frombuffer(used, np.int32)
            places = np.repeat(np.arange(len(sizes), dtype=np.uint16), np.frombuffer(sizes, np.int32))
            ends = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(known)))]).astype(np.int32) * 2
            held = pa.Array.from_buffers(pa.binary(), len(known), [
                None, pa.py_buffer(ends), pa.py_buffer(places[np.argsort(of, kind="stable")])])
            beginning = pa.array([(w + "$")[:longest] for w in known], pa.string())
            return pa.RecordBatch.from_arrays([
                *(pa.nulls(len(known), f.type) for f in list(schema)[:-4]), pa.array(np.full(len(known), first)),
                pa.nulls(len(known), pa.int64()), beginning, held], schema=schema)

        for b in batches:
            schema = schema or pa.schema([*list(b.schema)[:-1], pa.field("id", pa.int64()), pa.field("n", pa.int64()),
                                          pa.field("word", pa.string()), pa.field("places", pa.binary())])
            ids, counts = [], []
            for t in b.column(b.num_columns - 1).to_pylist():
                if len(used) >= INDEXED_WORDS or len(sizes) >= INDEXED_TEXTS:
                    yield words()
                    first += INDEXED_TEXTS
                    known.clear()
                    used, sizes = array("i"), array("i")
                found = LETTERS.findall(t.lower()) if t else []
                ids.append(first + len(sizes))
                counts.append(len(found))
                used.extend(map(known.__getitem__, found))
                sizes.append(len(found))
            yield pa.RecordBatch.from_arrays([
                *b.columns[:-1], pa.array(ids, pa.int64()), pa.array(counts, pa.int64()),
                pa.nulls(len(ids), pa.string()), pa.nulls(len(ids), pa.binary())], schema=schema)
        if known:
            yield words()

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema[:-1])
    return staged(rows.mapInArrow(index, f"{schema}id long, n long, word string, places binary"), "word-index")


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, places, ratio) to (id, total): the ratios of the words of each text, added up within a batch."""
    for b in batches:
        places = [np.frombuffer(x, np.uint16) for x in b["places"].to_pylist()]
        if places:
            sizes = [len(x) for x in places]
            ids, at = np.unique(np.repeat(b["id"].to_numpy(), sizes) + np.concatenate(places), return_inverse=True)
            total = np.bincount(at, np.repeat(b["ratio"].to_numpy(), sizes))
            yield pa.RecordBatch.from_pydict({"id": pa.array(ids), "total": pa.array(total)})


def _added_up_in_tasks(rows: DataFrame, steps: DataFrame, longest: int, min_ratio: float) -> DataFrame:
    """``rows`` with their number of words ``n`` in place of the text, and the ``total`` of their ratios.

    Every task has the whole table of steps, so texts are read once and not shuffled.
    """
    sent = rows.sparkSession.sparkContext.broadcast(dict(steps.select("start", "step").collect()))

    class Ratios(dict):
        def __missing__(self, word: str) -> float:
            ratio = sum(sent.value.get(start, 0.0) for start in beginnings(word, longest))
            if len(self) >= FLUSH:
                self.clear()
            self[word] = ratio = ratio if ratio > min_ratio else 0.0
            return ratio

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios = Ratios()
        for b in batches:
            words = (LETTERS.findall(t.lower()) if t else [] for t in b.column("text").to_pylist())
            n, total = zip(*((len(w), sum(map(ratios.__getitem__, w))) for w in words)) if b.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(n, pa.int64()), pa.array(total, pa.float64())],
                                             [*b.schema.names[:-1], "n", "total"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema[:-1])
    return rows.mapInArrow(rate, f"{schema}n long, total double")


def _added_up_by_joins(rows: DataFrame, steps: DataFrame, longest: int, min_ratio: float) -> DataFrame:
    """The same for a table of steps of any size: it is joined to an index of the words."""
    index = indexed(rows, longest)
    used = index.filter("word IS NOT NULL").select("id", "word", "places")
    starts = used.select("word").distinct().select(
        "word", F.explode(F.expr("transform(sequence(1, length(word)), n -> left(word, n))")).alias("start"))
    telling = staged(starts.join(steps, "start").groupBy("word").agg(F.sum("step").alias("ratio"))
                     .filter(F.col("ratio") > min_ratio), "telling-words")
    totals = (used.join(broadcast_if_small(telling), "word").select("id", "places", "ratio")
              .mapInArrow(_spread, "id long, total double").groupBy("id").agg(F.sum("total").alias("total")))
    return index.filter("word IS NULL").drop("word", "places").join(totals, "id", "left")


def score(docs: DataFrame, learned: dict[str, DataFrame], key: str = "doc_id", text: str = "text",
          extra: tuple[str, ...] = (), threshold: float = 0.3, evidence: float = 0.04,
          padding_words: int = 30, longest: int = 9, min_ratio: float = 2.0) -> DataFrame:
    """(key, *extra, score, predicted) for every row of ``docs``.

    The log-likelihood ratio of a text's words is divided by its length plus
    ``padding_words``, so that one word doesn't condemn a short text.  Ratios of words up to
    ``min_ratio`` are left out as noise; ``longest`` is that of the learned beginnings.  A
    text with ``evidence`` per word scores just ``threshold``.  Texts that are null, empty or
    without letters score 0, as does everything when nothing was learned.
    """
    if not learned:
        return docs.select(key, *extra, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    rows = docs.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate((key, *extra))], F.col(text).alias("text"))
    add_up = _added_up_in_tasks if is_small(learned["steps"]) else _added_up_by_joins
    e = F.coalesce("total", F.lit(0.0)) / (F.col("n") + padding_words)
    rated = add_up(rows, learned["steps"], longest, min_ratio).withColumn("score", e / (e + evidence * (1 - threshold) / threshold))
    return rated.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate((key, *extra))], "score",
                        (F.col("score") >= threshold).cast("int").alias("predicted"))
