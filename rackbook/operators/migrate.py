"""Dialect migration of entity documents, and record sanitising before publishing."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from rackbook import registry as R
from rackbook.functions import cleanse as C
from rackbook.sources.tables import once


DIRECTIONS = ("v1_to_v2", "v2_to_v1")


@dataclass
class Migration:
    documents: DataFrame  # catalog, file, namespace, entity_id, entity_ord, attrs
    manifest: DataFrame   # catalog, file (manifest name), files


def _rename_maps(direction: str) -> tuple[dict[str, str], dict[str, str], str]:
    if direction == "v1_to_v2":
        return R.MIGRATION_NAMESPACES, R.MIGRATION_FILES, R.MANIFEST_NAME["v2"]
    if direction == "v2_to_v1":
        return ({v: k for k, v in R.MIGRATION_NAMESPACES.items()}, {v: k for k, v in R.MIGRATION_FILES.items()},
                R.MANIFEST_NAME["v1"])
    raise ValueError(f"unknown migration direction {direction!r}")


def migrate(entities: DataFrame, direction: str) -> Migration:
    """Rename namespaces and document names of each catalog into the other dialect.

    Documents named ``_*`` (and, going to v2, the v1 manifest ``root.yaml``) are
    skipped, as are documents that failed to parse.  Every other row passes through
    with its ID, position and attributes unchanged; the rename needs no shuffle
    beyond the replay removal and the per-document parse check.
    """
    ns_map, file_map, manifest_name = _rename_maps(direction)
    e = once(entities, "entity_row_id").withColumn("_name", F.substring_index("file", "/", -1))
    skip = F.col("_name").startswith("_")
    if direction == "v1_to_v2":
        skip = skip | (F.col("_name") == R.MANIFEST_NAME["v1"])
    e = e.filter(~skip)
    broken = e.filter(F.col("namespace").isNull()).select("catalog", "file").distinct()
    kept = e.join(broken, ["catalog", "file"], "left_anti")
    new_name = F.coalesce(F.try_element_at(C.literal_map(file_map), F.col("_name")), F.col("_name"))
    folder = F.expr("substring(file, 1, length(file) - length(_name))")
    docs = kept.select(
        "catalog", F.concat(folder, new_name).alias("file"),
        F.coalesce(F.try_element_at(C.literal_map(ns_map), F.col("namespace")), F.col("namespace")).alias("namespace"),
        "entity_id", "entity_ord", "attrs")
    return Migration(docs, manifest(docs, direction).select("catalog", F.lit(manifest_name).alias("file"), "files"))


def manifest(documents: DataFrame, direction: str) -> DataFrame:
    """(catalog, files): each catalog's migrated documents by code point, the manifest itself left out."""
    name = _rename_maps(direction)[2]
    listed = documents.filter(F.substring_index("file", "/", -1) != name).select("catalog", "file").distinct()
    return listed.groupBy("catalog").agg(F.array_sort(F.collect_list("file")).alias("files"))


_BREAKS = re.compile(r"[\r\n]+")


def _sanitize_value(v):
    if isinstance(v, dict):
        return {k: _sanitize_value(x) for k, x in v.items() if not str(k).startswith("_")}
    if isinstance(v, list):
        return [_sanitize_value(x) for x in v]
    if isinstance(v, str):
        return _BREAKS.sub(" ", v)
    return v


def _sanitize_text(s: str | None) -> str | None:
    if s is None:
        return None
    try:
        value = json.loads(s)
    except ValueError:
        return None
    return json.dumps(_sanitize_value(value), ensure_ascii=False)


@pandas_udf(StringType())
def sanitize_json(attrs: pd.Series) -> pd.Series:
    """Drop ``_``-prefixed keys at every depth and turn CR/LF runs in strings into spaces.

    A small per-value helper: the recursive rewrite of arbitrary JSON has no built-in
    expression, so it runs on Arrow batches inside the tasks.
    """
    return attrs.map(_sanitize_text)


def sanitize_records(entities: DataFrame) -> DataFrame:
    """Entity attributes as they may be published; private entities are dropped."""
    e = once(entities, "entity_row_id").filter(F.try_parse_json("attrs").isNotNull())
    e = e.filter(F.col("entity_id").isNull() | ~F.col("entity_id").startswith("_"))
    return e.select("entity_row_id", "entity_id", sanitize_json("attrs").alias("attrs"))
