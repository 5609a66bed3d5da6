"""Helpers shared by the corpus operators: staging, size-checked joins, the held-out fold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackbook.session import scratch_path

#: A table is broadcast only when it was measured and its rows, written out as text, take no more bytes than this.
BROADCAST_BYTES = 16 << 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a reread of files that all executors share.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_small(df: DataFrame, limit: int | None = None) -> bool:
    """Whether the rows of a staged table, written out as text, take no more than ``limit`` bytes."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return size <= (BROADCAST_BYTES if limit is None else limit)


def broadcast_if_small(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Mark a staged table for broadcast if a measurement proves it small; else leave the join to adaptive execution."""
    return F.broadcast(df) if is_small(df, limit) else df


def held_out(key: str) -> Column:
    """True for the quarter of the rows that no model learns from, chosen by the key alone."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def in_slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices that hold about ``size`` bytes of text, or elements of lists, in ``column``, or one row with more."""
    values = batch.column(column)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    lengths = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1).tolist(), len(lengths)]
    for first, end in zip(cuts, cuts[1:]):
        yield batch.slice(first, end - first)
