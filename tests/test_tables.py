"""Sheet-to-entity builders, sharding, structure checks, routing and migration."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from rackbook import queries as QUERIES

from rackbook.operators import exporters as X
from rackbook.operators import importers as I
from rackbook.operators import migrate as M
from rackbook.operators import quality as Q
from rackbook.operators import reconcile as REC
from rackbook.operators.sheets import canonical_rows
from rackbook.plans import jobs as J
from rackbook.sources.tables import read_table
from tests.helpers import entities, sheet


def test_dedupe_policies(spark):
    rows = canonical_rows(sheet(spark, "Регионы", ["ID Региона", "Наименование"],
                                [["r1", "Old"], ["r2", "B"], ["r1", None]]))
    out = {(r["dialect"], r["id"]): r["title"] for r in I.import_regions(rows).collect()}
    assert out[("v1", "r1")] is None and out[("v2", "r1")] == "Old" and out[("v1", "r2")] == "B"
    dups = Q.duplicate_ids(Q.registrations(rows)).collect()
    assert [(d["dialect"], d["id"]) for d in dups] == [("v1", "r1")]


def test_checkpointed_duplicate_ids_equal_the_direct_plan(spark, odd):
    cols = ["catalog", "dialect", "id", "row_id", "sheet", "first_sheet"]
    direct = Q.duplicate_ids(Q.registrations(canonical_rows(read_table(spark, odd, "sheet_rows"))))
    want = Counter(tuple(r) for r in direct.select(*cols).collect())
    got = Counter(tuple(r) for r in QUERIES.duplicate_ids(spark, odd).collect())
    assert want and got == want


def test_cells_that_a_job_does_not_read_are_dropped_before_replays(spark):
    rows = sheet(spark, "Регионы", ["ID Региона", "Описание"], [["r1", "long text"], ["r1", None]])
    kept = canonical_rows(rows.union(rows), only=Q.REGISTRATION_HEADERS)
    assert [(r["id"], r["cells"]) for r in kept.collect()] == [("r1", {"ID Региона": "r1"})] * 2
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("map_filter")  # a plan lists its last step first


def test_findings_read_only_the_headers_they_name(spark, odd):
    rows = canonical_rows(read_table(spark, odd, "sheet_rows"))
    report = QUERIES.findings_report(spark, odd)
    want = Q.findings_report(Q.duplicate_ids(Q.registrations(rows)), Q.dangling_network_refs(rows)).select(report.columns)
    assert Counter(map(tuple, report.collect())) == Counter(map(tuple, want.collect()))
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("map_filter") >= plan.count("Relation [") > 0


def test_header_fallback_prefers_present_column(spark):
    rows = canonical_rows(sheet(spark, "Сети", ["ID Network", "Сетевой сегмент/зона(ID)", "Сетевой сегмент/зона"],
                                [["n1", None, "seg.a"]]))
    assert I.import_networks(rows, ("v2",)).first()["segment"] == []


def test_device_fan_out(spark):
    rows = canonical_rows(sheet(spark, "Сетевые устройства", ["ID Устройства", "Наименование", "Расположение"],
                                [["fw", None, "a.dc.01 a.dc.02"]]))
    got = sorted((r["entity_id"], r["title"], r["location"]) for r in I.import_devices(rows, ("v2",)).collect())
    assert got == [("fw-01", "fw", "a.dc.01"), ("fw-02", "fw", "a.dc.02")]
    rows = canonical_rows(sheet(spark, "Сетевые устройства", ["ID Устройства", "Расположение"],
                                [["fw", "a.dc.01, a.office.01"]]))
    got = [(r["entity_id"], r["location"]) for r in I.import_devices(rows, ("v2",)).collect()]
    assert got == [("fw-01", "a.office.01")]


def test_lan_fields_only_for_exact_lan(spark):
    rows = canonical_rows(sheet(spark, "Сети", ["ID Network", "Тип сети", "VLAN", "Адрес сети"],
                                [["n1", "lan", "10", "10.0.0.0/24"], ["n2", "LAN", "12.0", "10.1.0.0/24"]]))
    ents = {r["entity_id"]: json.loads(r["attrs"]) for r in J.import_entities(rows, "v2").collect()}
    assert "vlan" not in ents["n1"] and "ipnetwork" not in ents["n1"] and "lan_type" not in ents["n1"]
    assert ents["n2"]["vlan"] == 12 and ents["n2"]["ipnetwork"] == "10.1.0.0/24" and "lan_type" in ents["n2"]


def test_network_shards_and_reconciliation(spark):
    rows = canonical_rows(sheet(spark, "Сети", ["ID Network", "Расположение"],
                                [["a.n1", "a.dc.01 a.dc.02"], ["a.n2", None]]))
    shards = sorted(r["file"] for r in I.partition_networks(I.import_networks(rows, ("v1",))).collect())
    assert shards == ["networks_dc01.yaml", "networks_dc02.yaml", "networks_misc.yaml"]
    ents = J.import_entities(rows, "v1")
    src = REC.count_source_rows(rows, ("v1",)).drop("dialect")
    dest = ents.groupBy("catalog", "kind").agg(F.count(F.lit(1)).alias("n"))
    rec = REC.reconcile_counts(src, dest).first()
    assert (rec["source_n"], rec["dest_n"], rec["status"]) == (2, 3, "FAIL")


def test_structure_and_admission(spark):
    headers = spark.createDataFrame(
        [(1, 10, "c1", "c1/a.xlsx", 0, "Регионы", 0, ["Наименование"]),
         (2, 11, "c1", "c1/b.xlsx", 1, "Регионы", 0, ["ID Региона", "Наименование", "Описание"]),
         (3, 12, "c1", "c1/c.xlsx", 2, "Лист1", 0, ["x"])],
        "header_id bigint, file_id bigint, catalog string, file string, file_ord int, sheet string, sheet_ord int, "
        "headers array<string>")
    files = spark.createDataFrame(
        [(10, "c1", "c1/a.xlsx", 0, 1, None, True, None), (11, "c1", "c1/b.xlsx", 1, 1, None, True, None),
         (12, "c1", "c1/c.xlsx", 2, 1, None, True, None), (13, "c1", "c1/d.xlsx", 3, 0, None, False, "missing")],
        "file_id bigint, catalog string, path string, file_ord int, size_bytes bigint, modified_at timestamp, "
        "readable boolean, error string")
    st = {(r["file_id"], r["dialect"]): (r["status"], r["missing"]) for r in Q.validate_structure(headers, files).collect()}
    assert st[(10, "v2")] == ("CRITICAL", ["ID Региона"])
    assert st[(11, "v1")] == ("OK", [])
    assert st[(12, "v2")] == ("CRITICAL", [])
    runs = spark.createDataFrame(
        [(1, "c1", "import", "v2", False, False, ["c1/a.xlsx", "c1/b.xlsx", "c1/d.xlsx", "c1/z.xlsx"], 1)],
        "request_id bigint, catalog string, action string, profile string, force boolean, accept_warnings boolean, "
        "targets array<string>, attempt int")
    adm = {r["path"]: r["reason"] for r in Q.admit_workbooks(runs, files, Q.validate_structure(headers, files)).collect()}
    assert adm == {"c1/a.xlsx": "critical", "c1/b.xlsx": None, "c1/d.xlsx": "unreadable", "c1/z.xlsx": "unreadable"}
    forced = runs.withColumn("force", F.lit(True))
    adm = {r["path"]: r["admitted"] for r in Q.admit_workbooks(forced, files, Q.validate_structure(headers, files)).collect()}
    assert adm["c1/a.xlsx"] is True


def test_routing(spark):
    runs = spark.createDataFrame(
        [(1, "c1", "export", "v2_full", False, False, ["regions_kb.xlsx", "other.xlsx", "TA_Services.xlsx"], 1)],
        "request_id bigint, catalog string, action string, profile string, force boolean, accept_warnings boolean, "
        "targets array<string>, attempt int")
    got = {}
    for r in X.route_sheets(runs).collect():
        got.setdefault(r["target"], set()).add(r["sheet"])
    assert got["regions_kb.xlsx"] == {"Регионы", "AZ", "DC", "Офисы", "Сервисы КБ"}
    assert "other.xlsx" not in got
    assert got["TA_Services.xlsx"] == {"Тех. сервисы"}


def test_export_placeholder_for_empty_workbook(spark):
    ents = entities(spark, [("dc_region.yaml", "seaf.company.ta.services.dc_regions", "r1", '{"title": "North"}')])
    req = spark.createDataFrame(
        [(1, "c1", "export", "v2_full", False, False, ["regions.xlsx", "other.xlsx"], None, 1)],
        "request_id bigint, catalog string, action string, profile string, force boolean, accept_warnings boolean, "
        "targets array<string>, requested_at timestamp, attempt int")
    rows = {(r["workbook"], r["sheet"]): r["values"] for r in J.export_catalog(ents, req, "v2_full").rows.collect()}
    assert rows[("regions.xlsx", "Регионы")] == ["r1", "North", None]
    assert rows[("other.xlsx", "Empty")] == ["No data"]


def test_private_entities_are_not_written(spark):
    rows = canonical_rows(sheet(spark, "Регионы", ["ID Региона"], [["_draft"], ["r1"]]))
    ids = [r["entity_id"] for r in J.import_entities(rows, "v2").collect()]
    assert ids == ["r1"]


def test_sanitize_records(spark):
    # Attribute text made up for the test, with a private key and line breaks.
    ents = entities(spark, [("a.yaml", "ns", "x", '{"a": "l1\\r\\nl2", "_p": 1, "b": {"_q": 2, "c": [1, "x\\ny"]}}'),
                            ("a.yaml", "ns", "_y", '{"a": 1}')])
    out = M.sanitize_records(ents).collect()
    assert len(out) == 1
    assert json.loads(out[0]["attrs"]) == {"a": "l1 l2", "b": {"c": [1, "x y"]}}


def test_migration_renames_and_inverts(spark):
    ents = entities(spark, [("office.yaml", "seaf.ta.services.office", "o1", '{"title": "HQ"}'),
                            ("cluster.yaml", "seaf.ta.services.cluster", "c1", '{"title": "C"}'),
                            ("_draft.yaml", "version", None, "2")])
    fwd = M.migrate(ents, "v1_to_v2")
    got = sorted((r["file"], r["namespace"]) for r in fwd.documents.collect())
    assert got == [("cluster.yaml", "seaf.ta.services.cluster"), ("dc_office.yaml", "seaf.company.ta.services.dc_offices")]
    assert fwd.manifest.first()["files"] == ["cluster.yaml", "dc_office.yaml"]
    back_in = fwd.documents.withColumn("entity_row_id", F.monotonically_increasing_id()) \
        .withColumn("file_ord", F.lit(0)).withColumn("ns_ord", F.lit(0)).withColumn("loaded_at", F.current_timestamp())
    back = sorted((r["file"], r["namespace"]) for r in M.migrate(back_in, "v2_to_v1").documents.collect())
    assert back == [("cluster.yaml", "seaf.ta.services.cluster"), ("office.yaml", "seaf.ta.services.office")]


def test_catalog_diff(spark):
    left = entities(spark, [("a.yaml", "ns", "x", '{"k": 1, "j": [1, 2]}'), ("b.yaml", "ns", "y", '{"k": null}'),
                            ("c.yaml", "ns", "z", '{"k": 1}'), ("only_left.yaml", "ns", "q", "{}")], catalog="L")
    right = entities(spark, [("a.yaml", "ns", "x", '{"j": [1, 2], "k": 1}'), ("b.yaml", "ns", "y", "{}"),
                             ("c.yaml", "ns", "z", '{"k": 1}'), ("only_right.yaml", "ns", "q", "{}")], catalog="R")
    both = left.unionByName(right.withColumn("entity_row_id", F.col("entity_row_id") + 100))
    got = {r["file"]: r["status"] for r in REC.diff_catalogs(both, "L", "R").collect()}
    assert got == {"a.yaml": "equal", "b.yaml": "different", "c.yaml": "equal", "only_left.yaml": "missing",
                   "only_right.yaml": "extra"}
