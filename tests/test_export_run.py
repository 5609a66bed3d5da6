"""End-to-end export: published XLSX workbooks read back equal the rendered rows."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from rackbook import queries as Q
from rackbook import registry as R
from rackbook.sources import xlsx


def test_workbooks_round_trip_to_rows(spark, data_root):
    out = tempfile.mkdtemp(prefix="rackbook-export-test-")
    res = Q.run_export(spark, os.path.join(data_root, "sf0.001"), "v2_full", out)
    rows = res.rows.select("catalog", "workbook", "sheet", "values").collect()
    catalogs = sorted({r["catalog"] for r in rows})
    assert catalogs
    for catalog in catalogs[:5]:
        run = open(os.path.join(out, catalog, "CURRENT")).read().strip()
        folder = os.path.join(out, catalog, "_runs", run)
        want = Counter((r["workbook"], r["sheet"], tuple(r["values"])) for r in rows if r["catalog"] == catalog)
        got = Counter()
        for workbook in {w for w, _, _ in want}:
            with open(os.path.join(folder, workbook), "rb") as fh:
                for _, sheet, table in xlsx.read_workbook(fh.read()):
                    headers = R.EXPORT_SHEETS.get(sheet, [R.EMPTY_HEADER])
                    assert table[0] == headers
                    for values in table[1:]:
                        padded = list(values) + [None] * (len(headers) - len(values))
                        got[(workbook, sheet, tuple(padded))] += 1
        assert got == want


def test_export_reconciliation_is_published(spark, data_root):
    out = tempfile.mkdtemp(prefix="rackbook-export-test-")
    res = Q.run_export(spark, os.path.join(data_root, "sf0.001"), "v1", out)
    assert {r["status"] for r in res.reconciliation.collect()} <= {"OK", "FAIL"}
