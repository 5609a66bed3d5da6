"""Staged catalog tables: loading, replay removal, ingest rejects.

The ingest layer stages each catalog's workbooks and YAML documents as Parquet
tables (``workbook_files``, ``sheet_headers``, ``sheet_rows``, ``catalog_entities``,
``run_requests``).  Every job starts from these, so filters and column selections
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackbook.functions import attrs as A


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One staged table under ``base`` (``<base>/<name>.parquet``)."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def once(df: DataFrame, key: str) -> DataFrame:
    """Collapse replayed copies: rows equal in ``key`` are identical copies.

    Copies also agree in their sheet and namespace.  Grouping by these too changes no
    result, but lets filters on them reach the scan, so that a job on one sheet or kind
    shuffles only its own rows.
    """
    return df.dropDuplicates([key, *(c for c in ("sheet", "namespace") if c in df.columns)])


def sheet_rows(spark: SparkSession, base: str) -> DataFrame:
    return once(read_table(spark, base, "sheet_rows"), "row_id")


def catalog_entities(spark: SparkSession, base: str) -> DataFrame:
    return once(read_table(spark, base, "catalog_entities"), "entity_row_id")


def scan_workbooks(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Workbook rows of readable files, each row once, with their position and cells."""
    readable = files.filter(F.col("readable")).select("file_id")
    return (once(rows, "row_id")
            .join(readable, "file_id", "left_semi")
            .select("row_id", "catalog", "file", "file_ord", "sheet", "sheet_ord", "row_ord", "cells"))


def scan_catalog(entities: DataFrame) -> DataFrame:
    """YAML entity rows, each once, flagged ``ok`` when the namespace and JSON parse."""
    return (once(entities, "entity_row_id")
            .select("entity_row_id", "catalog", "file", "file_ord", "namespace", "ns_ord", "entity_id",
                    "entity_ord", "attrs",
                    (F.col("namespace").isNotNull() & A.parse("attrs").isNotNull()).alias("ok")))


def ingest_rejects(files: DataFrame, entities: DataFrame) -> DataFrame:
    """Input files that cannot be read, with the reason; the rest of a catalog proceeds.

    Unreadable workbooks carry their recorded error.  A document is unparseable when
    one of its rows has no namespace or attributes that are not valid JSON; a document
    whose only top-level value is a list (other than a manifest) is not a mapping.
    """
    workbooks = (files.filter(~F.col("readable"))
                 .select("catalog", F.col("path").alias("file"), F.lit("workbook").alias("source"),
                         F.col("error").alias("reason")))
    v = A.parse("attrs")
    is_list = F.schema_of_variant(v).startswith("ARRAY")
    flagged = (entities.select(
        "catalog", "file", "namespace",
        (F.col("namespace").isNull() | F.col("attrs").isNull() | v.isNull()).alias("bad"),
        (F.col("namespace").isNotNull() & (F.col("namespace") != "imports") & F.col("entity_id").isNull()
         & F.coalesce(is_list, F.lit(False))).alias("list_doc"))
        .groupBy("catalog", "file")
        .agg(F.bool_or("bad").alias("bad"),
             (F.bool_and("list_doc") & (F.min("namespace") == F.max("namespace"))).alias("list_doc"))
        .filter(F.col("bad") | F.col("list_doc")))
    documents = flagged.select("catalog", "file", F.lit("document").alias("source"),
                               F.when(F.col("bad"), F.lit("unparseable")).otherwise(F.lit("not a mapping"))
                               .alias("reason"))
    return workbooks.unionByName(documents).dropDuplicates(["catalog", "file"])
