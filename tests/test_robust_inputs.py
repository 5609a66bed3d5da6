"""Inputs that once lost rows or fields: separators in values, tables in folders, odd documents."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from rackbook import queries as Q
from rackbook.functions import attrs as A
from rackbook.operators import reconcile
from rackbook.sources import tables
from rackbook.streaming import jobs


def test_json_objects_keep_values_with_line_separators(spark):
    title = "a b c\n}"
    df = spark.createDataFrame([(title,)], "t string").select(A.json_object([("title", F.col("t"), None), ("none", F.lit(None).cast("string"), None)]))
    assert json.loads(df.first()[0]) == {"title": title, "none": None}


def test_reverse_namespaces_count_in_both_dialects(spark):
    rows = [("c", "seaf.ta.reverse.cloud.vms", "a"), ("c", "seaf.company.ta.reverse.cloud.disks", "b"), ("c", "other.reverse.x", "c")]
    df = spark.createDataFrame(rows, "catalog string, namespace string, entity_id string")
    assert [tuple(r) for r in reconcile.count_catalog_entities(df).collect()] == [("c", "reverse", 2)]


def test_only_documents_that_are_one_list_are_no_mappings(spark):
    entities = spark.createDataFrame(
        [("c", "list.yaml", "a", None, "[1]"), ("c", "both.yaml", "a", None, "[1]"), ("c", "both.yaml", "b", "x", "{}"),
         ("c", "root.yaml", "imports", None, "[\"x\"]"), ("c", "broken.yaml", None, None, None)],
        "catalog string, file string, namespace string, entity_id string, attrs string")
    files = spark.createDataFrame([], "catalog string, path string, readable boolean, error string")
    got = {r.file: r.reason for r in tables.ingest_rejects(files, entities).collect()}
    assert got == {"list.yaml": "not a mapping", "broken.yaml": "unparseable"}


def test_streams_read_a_table_stored_as_a_folder(spark, small, tmp_path):
    spark.read.parquet(f"{small}/sheet_rows.parquet").repartition(3).write.parquet(f"{tmp_path}/sheet_rows.parquet")
    rows = lambda folder: sorted(map(tuple, jobs.stream_rows_per_day(spark, folder).collect()), key=str)
    assert rows(str(tmp_path)) == rows(small) != []


def test_filters_on_one_sheet_or_kind_reach_the_scan(spark, small):
    for job, value in ((Q.import_regions, "Регионы"), (Q.export_regions, "dc_region")):
        plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        assert value in plan[plan.rindex("Aggregate ["):].split("\n", 1)[1]


def test_migration_manifests_list_the_written_documents(spark, small):
    listed = {(r.catalog, r.direction): r.files for r in Q.migration_manifest(spark, small).collect()}
    for direction, job, own in (("v1_to_v2", Q.migrate_v1_to_v2, "_root.yaml"), ("v2_to_v1", Q.migrate_v2_to_v1, "root.yaml")):
        files: dict[str, set[str]] = {}
        for r in job(spark, small).select("catalog", "file").distinct().collect():
            if r.file.rsplit("/", 1)[-1] != own:
                files.setdefault(r.catalog, set()).add(r.file)
        assert {c: f for (c, d), f in listed.items() if d == direction} == {c: sorted(f) for c, f in files.items()}


def test_round_trip_audit_names_what_an_import_loses(spark, small):
    lost = Q.roundtrip_audit(spark, small).filter("side = 'export'").select("sheet").distinct().collect()
    assert {"Связи", "Стенды и окружения", "Reverse"} <= {r.sheet for r in lost}
