"""Streaming jobs: results equal their batch statements, and a restart repeats nothing."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

from rackbook import reference_sql as S
from rackbook.streaming import jobs as STREAM
from tests.test_reference_sql import _norm, duck_rows


def _staging(data_root: str) -> str:
    """A staging folder holding one copy of the sample's sheet rows."""
    folder = tempfile.mkdtemp(prefix="rackbook-stream-in-")
    shutil.copy(os.path.join(data_root, "odd", "sheet_rows.parquet"), folder)
    return folder


def _rows(df) -> Counter:
    return Counter(_norm(tuple(r)) for r in df.collect())


def test_rows_per_day_survives_restart(spark, data_root):
    base = _staging(data_root)
    state = tempfile.mkdtemp(prefix="rackbook-stream-state-")
    first = _rows(STREAM.stream_rows_per_day(spark, base, state))
    again = _rows(STREAM.stream_rows_per_day(spark, base, state))
    assert first == again == duck_rows(base, S.ROWS_PER_INGEST_DAY_SQL)


def test_sheet_ingest_keeps_latest_versions(spark, data_root):
    base = _staging(data_root)
    state = tempfile.mkdtemp(prefix="rackbook-stream-state-")
    first = _rows(STREAM.stream_sheet_ingest(spark, base, state))
    again = _rows(STREAM.stream_sheet_ingest(spark, base, state))
    assert first == again == duck_rows(base, S.LATEST_WORKBOOK_VERSION_ROWS_SQL)


def test_network_upserts_one_row_per_network(spark, data_root):
    base = _staging(data_root)
    state = tempfile.mkdtemp(prefix="rackbook-stream-state-")
    table = STREAM.stream_network_upserts(spark, base, state)
    keys = [(r["catalog"], r["id"]) for r in table.select("catalog", "id").collect()]
    assert keys and len(keys) == len(set(keys))
    again = STREAM.stream_network_upserts(spark, base, state)
    assert _rows(again) == _rows(table)
