"""Near-duplicate vectors by spherical-cap filters.

Filter directions are sums of one random direction per half of the dimensions, so those a
vector lies close to are found by decoding two short lists instead of trying them all.
Vectors are joined on the first half of their filters, which many filters share, and
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackbook.llm.common import broadcast_if_small, staged
from rackbook.llm.components import connected

#: Vectors compared at once; larger filters are split into pairs of such blocks.
BLOCK = 8000


def codebooks(dims: int, codes: int) -> list[np.ndarray]:
    """Unit directions of each half, the same in every task."""
    rng = np.random.default_rng(dims)
    books = [rng.standard_normal((codes, size)) for size in (dims - dims // 2, dims // 2)]
    return [b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12) for b in books]


def decode(unit: np.ndarray, codes: int, mean_filters: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) of every filter direction a unit vector exceeds, and of its closest one in any case.

    The threshold lets a random vector exceed ``mean_filters`` of the ``codes`` squared
    directions on average.
    """
    dims = unit.shape[1]
    first, second = codebooks(dims, codes)
    a, b = unit[:, :len(first[0])] @ first.T, unit[:, len(first[0]):] @ second.T
    limit = NormalDist().inv_cdf(1 - min(0.5, mean_filters / codes ** 2)) * sqrt(2 / max(dims, 2))
    limit = np.minimum(limit, a.max(1) + b.max(1))[:, None]
    rows, i = np.nonzero(a + b.max(1, keepdims=True) >= limit)
    at, j = np.nonzero(a[rows, i][:, None] + b[rows] >= limit[rows])
    return rows[at], i[at] * codes + j


def halves(unit: np.ndarray, codes: int, mean_filters: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, first half) of the filters a unit vector exceeds, each once."""
    rows, filters = decode(unit, codes, mean_filters)
    return np.divmod(np.unique(rows * codes + filters // codes), codes)


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                    min_cosine: float = 0.93, filters_per_code: float = 1.5) -> DataFrame:
    """(key, n_links, component_id, kept) for every row of ``vectors``.

    Vectors link if their labels are equal and not null and their cosine is at least
    ``min_cosine``.  Null or zero vectors and those with null or non-finite parts link
    with nothing, nor do vectors of different length.  Equal vectors are searched once and
    count as links of each other; so do repeated rows.  ``component_id`` is the smallest
    key reachable, ``kept`` marks the row that carries it.
    """
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col(label).isNotNull() & whole & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(key).alias("id"), F.when(usable, F.xxhash64(label, vector)).alias("same"))
    groups = staged(rows.filter("same IS NOT NULL").groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("n")), "vectors")
    biggest = vectors.groupBy(label).agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    # More vectors get more filters, so that those of one filter still fit a block.
    codes = max(8, ceil(6 * biggest / BLOCK))
    mean_filters = filters_per_code * codes
    distinct = vectors.filter(usable).select(
        F.col(key).alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).alias("v")).join(
        broadcast_if_small(groups.select("id", "n")), "id").dropDuplicates(["id"])

    def filters(payload: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                sizes = b["v"].map(len)
                for dims in sizes.unique():
                    part = b[sizes == dims]
                    x = np.stack(part["v"].to_numpy())
                    unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
                    at, code = halves(unit, codes, mean_filters)
                    out = pd.DataFrame({"label": part["label"].to_numpy()[at], "dims": dims, "filter": code})
                    if payload:
                        raw = np.array([r.tobytes() for r in x], dtype=object)
                        out = out.assign(id=part["id"].to_numpy()[at], n=part["n"].to_numpy()[at], v=raw[at])
                    yield out
        return run

    place = "label string, dims int, filter long"
    full = (distinct.mapInPandas(filters(False), place).groupBy("label", "dims", "filter").agg(F.count("*").alias("size"))
            .filter(F.col("size") > BLOCK).withColumn("parts", F.ceil(F.col("size") / BLOCK).cast("int")))
    found = distinct.mapInPandas(filters(True), f"{place}, id long, n long, v binary").join(
        broadcast_if_small(staged(full.drop("size"), "full-filters")), ["label", "dims", "filter"], "left")
    # A full filter's vectors fall into parts; each pair of parts, and each part itself, is one block.
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    found = found.withColumn("part", F.coalesce(part, F.lit(0))).withColumn("other", F.explode(
        F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).select(
        "label", "dims", "filter", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        "part", "id", "n", "v")
    kind = np.float32 if vectors.schema[vector].dataType.elementType.simpleString() == "float" else np.float64

    def compare(where: tuple, b: pd.DataFrame) -> pd.DataFrame:
        _, dims, code, low, high = where
        x = np.frombuffer(b"".join(b["v"]), kind).reshape(len(b), dims).astype(float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        linked = np.concatenate([x[i:i + 500] @ x.T >= min_cosine for i in range(0, len(x), 500)])
        np.fill_diagonal(linked, False)
        if low != high:
            linked &= b["part"].to_numpy()[:, None] != b["part"].to_numpy()
        ids, root = b["id"].to_numpy(), b["id"].to_numpy()
        near = np.flatnonzero(linked.any(1))
        while len(near):
            least = np.array([min(root[i], root[linked[i]].min()) for i in near])
            if (least == root[near]).all():
                break
            root = root.copy()
            root[near] = least
        # A pair is counted in the first block that holds both.
        at, codes_of = halves(x[near], codes, mean_filters)
        for earlier in np.unique(codes_of[codes_of < code]):
            both = near[at[codes_of == earlier]]
            linked[np.ix_(both, both)] = False
        return pd.DataFrame({"id": ids[near], "links": linked[near].astype(np.int64) @ b["n"].to_numpy(), "root": root[near]})

    links = staged(found.groupBy("label", "dims", "filter", "low", "high").applyInPandas(
        compare, "id long, links long, root long"), "vector-links")
    roots = connected(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    told = (groups.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
            .join(roots.withColumnRenamed("node", "id"), "id", "left")
            .select("same", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("root", "id").alias("root")))
    return rows.join(broadcast_if_small(staged(told, "vector-groups")), "same", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "id").alias("component_id"),
        F.coalesce(F.col("root") == F.col("id"), F.lit(True)).alias("kept"))
