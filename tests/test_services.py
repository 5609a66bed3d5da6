"""Technical services: classification, location inference and merging of partial rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from rackbook.operators import importers as I
from rackbook.operators import quality as Q
from rackbook.operators import reconcile as REC
from rackbook.operators.sheets import canonical_rows
from tests.helpers import sheet

HEADERS = ["Идентификатор", "Наименование", "Класс", "Тип сервиса", "Тип резервирования", "Подключен к сети", "ЦОД"]
ROWS = [
    ["s.db", None, "Cluster", "Реляционные СУБД", None, "a.dc02.x", None],
    ["s.db", "Second", "Software", None, "N+1", "a.dc01.x", "a.dc.09"],
    ["s.mon", "Logs", "Cluster", "Логгирование", "no", "z\na.office.lan\nz", None],
    ["s.db", "Disk", "Storage", None, None, None, None],
    ["n/a", "Lost", "Cluster", None, None, None, None],
]


def _rows(spark):
    return canonical_rows(sheet(spark, "Тех. сервисы", HEADERS, ROWS))


def test_merge_and_classify(spark):
    out = {(r["dialect"], r["kind"], r["id"]): r for r in I.import_tech_services(_rows(spark)).collect()}
    db = out[("v1", "cluster", "s.db")]
    assert db["title"] is None and db["reservation_type"] is None
    assert db["service_type"] == "СУБД"
    assert db["location"] == ["a.dc.02", "a.dc.09"]
    assert db["network_connection"] == ["a.dc01.x", "a.dc02.x"]
    mon = out[("v1", "monitoring", "s.mon")]
    assert mon["ha"] is True and mon["location"] == ["a.office"]
    assert mon["network_connection"] == ["z", "a.office.lan", "z"]
    assert ("v1", "storage", "s.db") in out
    v2_db = out[("v2", "compute_service", "s.db")]
    assert v2_db["service_type"] == "Серверы приложений и т.д."
    assert not any(k[2] == "n/a" for k in out)


def test_duplicate_ids_and_counts(spark):
    rows = _rows(spark)
    dups = Q.duplicate_ids(Q.registrations(rows)).groupBy("dialect").count().collect()
    assert {r["dialect"]: r["count"] for r in dups} == {"v1": 1, "v2": 1}
    counts = {(r["dialect"], r["kind"]): r["n"] for r in REC.count_source_rows(rows).collect()}
    assert counts[("v1", "cluster")] == 1
    # Rows 1 and 2 are clusters in dialect 2 (row 3 is monitoring by its service type).
    assert counts[("v2", "cluster")] == 2


def test_unknown_networks_without_network_sheet(spark):
    rows = _rows(spark)
    warn = Q.dangling_network_refs(rows, ("v1",))
    assert warn.count() == 5


def test_findings_report_limits_warnings(spark):
    errors = spark.createDataFrame([("c", "v1", "x", 1, "Сети", "AZ", (0, 0, 1, 1)), ("c", "v1", "y", 2, "Сети", "DC", (0, 0, 2, 2))],
                                   "catalog string, dialect string, id string, row_id bigint, sheet string, "
                                   "first_sheet string, ord struct<a:int,b:int,c:bigint,d:bigint>")
    warnings = spark.createDataFrame([("c", "v1", f"o{i}", i, (0, 0, i, i), 0, "n") for i in range(12)],
                                     "catalog string, dialect string, owner_id string, row_id bigint, "
                                     "ord struct<a:int,b:int,c:bigint,d:bigint>, pos int, network_id string")
    rep = Q.findings_report(errors, warnings).collect()
    sev = [r["severity"] for r in rep]
    assert sev.count("ERROR") == 2 and sev.count("WARN") == 10
    info = [r for r in rep if r["severity"] == "INFO"]
    assert len(info) == 1 and info[0]["n"] == 2
    kept = sorted(r["row_id"] for r in rep if r["severity"] == "WARN")
    assert kept == list(range(10))
