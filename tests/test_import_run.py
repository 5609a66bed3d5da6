"""End-to-end import: published documents read back equal the entity table, also after a stop."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

import pytest

from rackbook import queries as Q
from rackbook.plans import jobs
from rackbook.sources.documents import read_documents


@pytest.fixture(scope="module")
def v2_run(spark, small):
    out = tempfile.mkdtemp(prefix="rackbook-import-test-")
    return Q.run_import(spark, small, "v2", out), out


def published(spark, out: str) -> dict[tuple[str, str, str], object]:
    rows = read_documents(spark, out).collect()
    assert {r["error"] for r in rows} == {None}
    return {(r["catalog"], r["file"], r["entity_id"]): json.loads(r["attrs"]) for r in rows}


def expected(entities) -> dict[tuple[str, str, str], object]:
    rows = entities.collect()
    found = {(r["catalog"], r["file"], r["entity_id"]): json.loads(r["attrs"]) for r in rows}
    assert len(found) == len(rows)
    for catalog in {r["catalog"] for r in rows}:
        found[catalog, "_root.yaml", None] = sorted({r["file"] for r in rows if r["catalog"] == catalog})
    return found


def test_documents_round_trip_to_entities(spark, v2_run):
    res, out = v2_run
    found = published(spark, out)
    assert found and found == expected(res.entities)


def test_entities_keep_their_order(spark, v2_run):
    res, out = v2_run
    place = "row_number() OVER (PARTITION BY catalog, file ORDER BY {}) - 1 AS place"
    want = res.entities.selectExpr("catalog", "file", "entity_id", place.format("ord")).collect()
    got = read_documents(spark, out).filter("entity_id IS NOT NULL").selectExpr("catalog", "file", "entity_id", "entity_ord AS place").collect()
    assert set(map(tuple, got)) == set(map(tuple, want))


def test_reports_are_published(v2_run):
    res, _ = v2_run
    recon = res.reconciliation.collect()
    assert recon and {r["status"] for r in recon} <= {"OK", "FAIL"}
    assert res.status.count() > 0
    assert set(res.findings.columns) >= {"catalog", "severity", "rule"}


def test_a_stopped_import_resumes_without_copies(spark, small, v2_run, monkeypatch):
    out = tempfile.mkdtemp(prefix="rackbook-import-test-")
    with monkeypatch.context() as m:
        def stop(*_):
            raise KeyboardInterrupt
        m.setattr(jobs.sinks, "_commit", stop)  # all documents are written, none is published
        with pytest.raises(KeyboardInterrupt):
            Q.run_import(spark, small, "v2", out)
    assert list(Path(out).glob("*/_runs/*/*.yaml")) and not list(Path(out).glob("*/CURRENT"))

    res = Q.run_import(spark, small, "v2", out)
    assert published(spark, out) == expected(res.entities) == expected(v2_run[0].entities)
    assert {len(list(c.glob("_runs/*"))) for c in Path(out).iterdir() if (c / "_runs").exists()} == {1}

    times = {p: p.stat().st_mtime_ns for p in Path(out).glob("*/_runs/*/*.yaml")}
    again = Q.run_import(spark, small, "v2", out)  # everything is finished: nothing is written again
    assert {p: p.stat().st_mtime_ns for p in times} == times
    assert expected(again.entities) == expected(res.entities)
