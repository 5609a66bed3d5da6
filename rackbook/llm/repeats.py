"""Removal of passages that occur more than once, by sorting suffixes in a distributed merge.

Sorting every suffix isn't needed: each window of ``width`` bytes picks one anchor by its
content, so equal windows have equal anchors, and only suffixes at anchors are sorted.
Tasks write them as sorted, front-coded runs; loser trees merge the runs and use the known
common prefixes instead of comparing them again.  Windows around repeated anchors are then
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from rackbook.llm.common import broadcast_if_small, in_slices, staged

#: Bytes of a text handled at once, suffixes per run, windows compared at once.
BLOCK, RUN, WINDOWS = 1 << 21, 100_000, 1 << 19
#: Bytes of several texts that a task turns into rows at once.
SLICE = 1 << 20
#: Bytes of text whose suffixes are merged in one part.
PART_BYTES = 32 << 20
#: A class of more contexts than this is compared across tasks, in groups of this many neighbouring windows.
FULL_CLASS, GROUP = 500, 32
A, B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x9E3779B97F4A7C15)


def hashes(data: bytes, width: int) -> np.ndarray:
    """A 64-bit hash of every string of ``width`` bytes in ``data``, by doubling."""
    level = (np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * B
    n, size, done, out = len(data) - width + 1, 1, 0, None
    while True:
        level ^= level >> np.uint64(29)
        if width & size:
            part = level[done:done + n]
            out = part.copy() if out is None else (out ^ (out >> np.uint64(31))) * A + part
            done += size
        if done == width:
            return out
        level = level[:-size] * A + (level[size:] ^ (level[size:] >> np.uint64(31))) * B
        size *= 2


def anchors(text: bytes, width: int, core: int) -> Iterator[tuple[int, int, int]]:
    """(first window, windows, anchor): each stretch of windows that pick the same anchor.

    A window picks the string of ``core`` bytes within it that has the least hash.
    """
    low, span = np.uint64((1 << 22) - 1), width - core + 1
    for at in range(0, len(text) - width + 1, BLOCK):
        part = text[at:at + BLOCK + width - 1]
        keyed = hashes(part, core) & ~low | np.arange(len(part) - core + 1, dtype=np.uint64)
        n = len(keyed)
        padded = np.full(-(-n // span) * span, np.uint64(2**64 - 1))
        padded[:n] = keyed
        rows = padded.reshape(-1, span)
        before = np.minimum.accumulate(rows, 1).ravel()
        after = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
        least = np.minimum(after[:n - span + 1], before[span - 1:n])
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        yield from zip((first + at).tolist(), np.diff(np.append(first, len(least))).tolist(),
                       ((least[first] & low).astype(np.int64) + at).tolist())


def front_coded(suffixes: Counter, core: int) -> tuple[bytes, bytes, bytes]:
    """A sorted run: common prefix with the suffix before, whether seen twice, and the rest of each suffix."""
    run = sorted(suffixes)
    table = np.frombuffer(b"".join(run), np.uint8).reshape(-1, core)
    shared = np.concatenate(([0], (table[1:] != table[:-1]).argmax(1))).astype(np.uint8)
    return shared.tobytes(), bytes(suffixes[s] > 1 for s in run), b"".join([s[n:] for s, n in zip(run, shared.tolist())])


def read_run(shared: bytes, twice: bytes, rest: bytes, core: int) -> Iterator[tuple[bytes, int, int]]:
    suffix, at = b"", 0
    for n, t in zip(shared, twice):
        suffix = suffix[:n] + rest[at:at + core - n]
        at += core - n
        yield suffix, n, t


def merged(runs: list[Iterator[tuple[bytes, int, int]]]) -> Iterator[tuple[bytes, int, int]]:
    """Merge sorted runs of (suffix, prefix shared with the one before, mark) by a loser tree.

    Every candidate knows the prefix it shares with the last suffix given out.  The longer
    one is the smaller suffix; only on equal lengths are bytes compared, from there on.
    """
    k = len(runs)
    heads = [next(r, None) for r in runs]
    shared = [0] * k

    def wins(i: int, j: int) -> bool:
        if heads[i] is None or heads[j] is None:
            return heads[j] is None
        if shared[i] != shared[j]:
            return shared[i] > shared[j]
        a, b, n = heads[i][0], heads[j][0], shared[i]
        while n < len(a) and n < len(b) and a[n] == b[n]:
            n += 1
        first = a[n:n + 1] <= b[n:n + 1]
        shared[j if first else i] = n
        return first

    losers, best = [-1] * k, 0
    for i in range(k):
        best, node = i, (i + k) // 2
        while node:
            if losers[node] < 0:
                losers[node], best = best, -1
                break
            if wins(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2
    while heads[best] is not None:
        yield heads[best][0], shared[best], heads[best][2]
        heads[best] = next(runs[best], None)
        shared[best] = heads[best][1] if heads[best] else 0
        node = (best + k) // 2
        while node:
            if wins(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _batch(rows: list[tuple], **types: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], list(types))


def _sliced(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices of few bytes, so that a task's memory does not grow with the length of the texts."""
    for b in batches:
        yield from in_slices(b, text, SLICE)


def _key(suffix: bytes) -> int:
    return xxhash.xxh64_intdigest(suffix) - (1 << 63)


def repeated_anchors(texts: DataFrame, width: int, core: int) -> DataFrame:
    """(anchor): keys of the anchor suffixes that occur more than once in ``texts`` (row, text)."""
    # Equal suffixes fall into the same part, each part is merged on its own; more text makes more parts, not larger ones.
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def out() -> pa.RecordBatch:
            split: dict[int, Counter] = {}
            for s, n in found.items():
                split.setdefault(crc32(s[:16]) % parts, Counter())[s] = n
            found.clear()
            coded = [(p, *front_coded(c, core)) for p, c in split.items()]
            return pa.RecordBatch.from_arrays(
                [pa.array([c[i] for c in coded], pa.int32() if i == 0 else pa.binary()) for i in range(4)],
                ["part", "shared", "twice", "rest"])

        for b in _sliced(batches, "text"):
            for t in b.column("text").to_pylist():
                found.update([t[p:p + core] for _, _, p in anchors(t, width, core)])
                if len(found) > RUN:
                    yield out()
        yield out()

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        sources = [read_run(*r, core) for r in part[["shared", "twice", "rest"]].itertuples(index=False)]
        return pd.DataFrame({"anchor": [_key(s) for s, n, twice in merged(sources) if twice or n == core]}, dtype="int64")

    return texts.mapInArrow(runs, "part int, shared binary, twice binary, rest binary").groupBy("part").applyInPandas(
        merge, "anchor long").distinct()


def _ranges(mask: np.ndarray) -> list[int]:
    """Start and end of each run of true values, one after the other."""
    return np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])))).tolist()


def _repeated_in_classes(contexts: DataFrame, width: int) -> DataFrame:
    """(context, ranges): windows that occur again among the contexts of their class."""
    def solve(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        own = [hashes(data, width) for _, _, data in rows]
        every = np.concatenate(own)
        _, at, n = np.unique(every, return_inverse=True, return_counts=True)
        again = np.split(n[at] > 1, np.cumsum([len(o) for o in own])[:-1])
        return pa.RecordBatch.from_arrays([
            pa.array([c for _, c, _ in rows], pa.int64()),
            pa.array([_ranges(m) for m in again], pa.list_(pa.int32()))], ["context", "ranges"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for b in batches:
            for row in zip(*(b.column(c).to_pylist() for c in ("anchor", "context", "data"))):
                if size > WINDOWS and row[0] != held[-1][0]:
                    yield solve(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield solve(held)

    return contexts.repartition("anchor").sortWithinPartitions("anchor").select("anchor", "context", "data").mapInArrow(
        run, "context long, ranges array<int>")


def _elsewhere(rows: DataFrame, key: str) -> DataFrame:
    """(key, least): values of ``key`` that more than one context has, with the smallest of these contexts."""
    return (rows.groupBy(key).agg(F.min("context").alias("least"), F.max("context").alias("most"))
            .filter("least < most").select(key, "least"))


def _repeated_across_tasks(contexts: DataFrame, width: int, core: int) -> DataFrame:
    """The same for classes too large for one task, whose anchor starts at byte ``at`` of each context.

    Equal windows hold their anchor at the same place.  So windows are compared in
    groups of neighbouring places: where the bytes that all windows of a group share are in
    no other context, none of the windows is; where all bytes of the group are, every window
    is.  Only windows of the remaining groups become rows of their own.
    """
    step = min(GROUP, width - core + 1)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _sliced(batches, "data"):
            found = []
            for context, at, data in zip(*(c.to_pylist() for c in b.columns)):
                first, n = 0, len(data) - width + 1
                while first < n:
                    last = at - (at - first) // step * step
                    end = min(last + 1, n)
                    found.append((context, first, end, _key(data[last:last - step + 1 + width]), _key(data[first:end - 1 + width])))
                    first = end
            yield _batch(found, context=pa.int64(), first=pa.int32(), end=pa.int32(), inner=pa.int64(), outer=pa.int64())

    groups = staged(contexts.select("context", "at", "data").mapInArrow(
        group, "context long, first int, end int, inner long, outer long"), "window-groups")
    inner = staged(_elsewhere(groups, "inner").select("inner"), "shared-bytes")
    met = staged(groups.join(broadcast_if_small(inner), "inner").drop("inner"), "met-groups")
    outer = staged(_elsewhere(met, "outer"), "equal-groups")
    told = staged(met.join(broadcast_if_small(outer), "outer", "left"), "told-groups")
    # One of several equal groups stands for all of them.
    unsure = staged(told.filter("least is null or least = context").groupBy("context").agg(
        F.collect_list(F.struct("first", "end")).alias("groups")), "unsure-groups")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _sliced(batches, "data"):
            for context, data, parts in zip(*(c.to_pylist() for c in b.columns)):
                own = hashes(data, width).view(np.int64)
                at = np.concatenate([np.arange(g["first"], g["end"], dtype=np.int32) for g in parts])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), context)), pa.array(at), pa.array(own[at])],
                                                 ["context", "at", "window"])

    windows = staged(contexts.select("context", "data").join(broadcast_if_small(unsure), "context").mapInArrow(
        split, "context long, at int, window long"), "single-windows")
    again = staged(_elsewhere(windows, "window").select("window"), "equal-windows")
    single = windows.join(broadcast_if_small(again), "window").select("context", F.col("at").alias("first"), (F.col("at") + 1).alias("end"))
    return (told.filter("least is not null").select("context", "first", "end").unionByName(single)
            .groupBy("context").agg(F.flatten(F.collect_list(F.array("first", "end"))).alias("ranges")))


def _covered(ranges: list[list[int]], width: int) -> list[list[int]]:
    """Maximal runs of bytes under windows whose starts lie in ``ranges``."""
    spans: list[list[int]] = []
    for first, end in sorted(ranges):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end + width - 1)
        else:
            spans.append([first, end + width - 1])
    return spans


def _spans(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(row_, gone_): start and end of each run of repeated bytes, from the repeated windows ``found`` in each row.

    A text may have far more windows than bytes that stay, so only one text's are Python objects at a time.
    """
    for b in batches:
        spans = []
        for marks in b.column("found"):
            ranges = [[m["first"] + s, m["first"] + e] for m in marks.as_py() for s, e in zip(m["ranges"][::2], m["ranges"][1::2])]
            spans.append([x for span in _covered(ranges, width) for x in span])
        yield pa.RecordBatch.from_arrays([b.column("row"), pa.array(spans, pa.list_(pa.int32()))], ["row_", "gone_"])


def remove_repeats(docs: DataFrame, text: str = "text", width: int = 400, core: int = 64) -> DataFrame:
    """``docs`` with columns ``spans`` (removed bytes as start, end, start, end ...) and ``kept`` (the other bytes).

    A byte goes if a string of ``width`` bytes over it also starts anywhere else, in the
    same text or another, so every copy of a passage goes.  Texts are UTF-8 bytes, a null
    text is empty; repeated rows are texts of their own.
    """
    # Rows are told apart by their content: equal rows lose the same bytes.
    rows = docs.withColumn("row_", F.xxhash64(F.col(text))).withColumn("bytes_", F.coalesce(F.encode(text, "UTF-8"), F.lit(b"")))
    texts = rows.filter(F.length("bytes_") >= width).select(F.col("row_").alias("row"), F.col("bytes_").alias("text"))
    repeated = staged(repeated_anchors(texts, width, core), "repeated-anchors")

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _sliced(batches, "text"):
            yield _batch([(r, first, n, p - first, _key(t[p:p + core])) for r, t in zip(*(c.to_pylist() for c in b.columns))
                          for first, n, p in anchors(t, width, core)],
                         row=pa.int64(), first=pa.int64(), n=pa.int32(), at=pa.int32(), anchor=pa.int64())

    marked = (texts.mapInArrow(list_anchors, "row long, first long, n int, at int, anchor long").join(broadcast_if_small(repeated), "anchor")
              .groupBy("row").agg(F.collect_set(F.struct("first", "n", "at", "anchor")).alias("marks")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _sliced(batches, "text"):
            found = []
            for r, t, marks in zip(*(c.to_pylist() for c in b.columns)):
                for m in marks:
                    data = t[m["first"]:m["first"] + m["n"] + width - 1]
                    found.append((r, m["first"], m["anchor"], _key(data), m["at"], data))
            yield _batch(found, row=pa.int64(), first=pa.int64(), anchor=pa.int64(), context=pa.int64(), at=pa.int32(), data=pa.binary())

    around = staged(texts.join(broadcast_if_small(staged(marked, "marked-texts")), "row").select("row", "text", "marks").mapInArrow(
        cut, "row long, first long, anchor long, context long, at int, data binary"), "anchor-contexts")
    contexts = staged(around.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.first("at").alias("at"), F.first("data").alias("data")), "contexts")
    sizes = staged(contexts.groupBy("anchor").agg(F.count("*").alias("size")).filter("size > 1"), "anchor-classes")
    shared = contexts.join(broadcast_if_small(sizes), "anchor")
    partly = _repeated_in_classes(shared.filter(F.col("size") <= FULL_CLASS), width)
    if sizes.filter(F.col("size") > FULL_CLASS).limit(1).count():
        partly = partly.unionByName(_repeated_across_tasks(shared.filter(F.col("size") > FULL_CLASS), width, core))
    # All windows of a context that occurs twice are repeated.
    whole = contexts.filter("n > 1").select("context", F.array(F.lit(0), F.length("data") - width + 1).alias("ranges"))
    ranges = staged(whole.unionByName(partly.filter(F.size("ranges") > 0)), "repeated-windows")
    found = (around.select("row", "first", "context").join(broadcast_if_small(ranges), "context")
             .groupBy("row").agg(F.collect_set(F.struct("first", "ranges")).alias("found")))

    gone = staged(found.mapInArrow(lambda batches: _spans(batches, width), "row_ long, gone_ array<int>"), "repeated-spans")
    names = docs.columns

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _sliced(batches, "bytes_"):
            spans, kept = [], []
            for t, cut_out in zip(b.column("bytes_").to_pylist(), b.column("gone_").to_pylist()):
                edges = [0, *(cut_out or ()), len(t)]
                spans.append(edges[1:-1])
                kept.append(b"".join([t[s:e] for s, e in zip(edges[::2], edges[1::2])]))
            columns = [b.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, pa.list_(pa.int32())), pa.array(kept, pa.binary())],
                                             [*names, "spans", "kept"])

    return rows.join(broadcast_if_small(gone), "row_", "left").mapInArrow(
        remove, StructType([*docs.schema, StructField("spans", ArrayType(IntegerType())), StructField("kept", BinaryType())]))
