"""Builders of small staged tables for tests."""

from __future__ import annotations

import datetime as dt

ROW_SCHEMA = ("row_id bigint, file_id bigint, catalog string, file string, file_ord int, sheet string, "
              "sheet_ord int, row_ord bigint, cells map<string,string>, edited_at timestamp, ingested_at timestamp")
ENTITY_SCHEMA = ("entity_row_id bigint, catalog string, file string, file_ord int, namespace string, ns_ord int, "
                 "entity_id string, entity_ord bigint, attrs string, loaded_at timestamp")

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def sheet(spark, sheet_name, headers, rows, catalog="c1", file="c1/book.xlsx", file_ord=0, sheet_ord=0,
          file_id=1, first_row_id=1):
    """Rows of one sheet: every header is a key of each row's cells, blanks are null."""
    out = []
    for i, values in enumerate(rows):
        cells = {h: v for h, v in zip(headers, values)}
        out.append((first_row_id + i, file_id, catalog, file, file_ord, sheet_name, sheet_ord, i + 1, cells, T0, T0))
    return spark.createDataFrame(out, ROW_SCHEMA)


def entities(spark, items, catalog="c1"):
    """Entity rows from (file, namespace, entity_id, attrs JSON) tuples, in document order."""
    out = []
    ns_pos: dict = {}
    files = sorted({f for f, *_ in items})
    for i, (file, ns, eid, attrs) in enumerate(items):
        key = (file, ns)
        ns_pos.setdefault(file, {})
        ns_ord = ns_pos[file].setdefault(ns, len(ns_pos[file]))
        out.append((i + 1, catalog, file, files.index(file), ns, ns_ord, eid, i, attrs, T0))
    return spark.createDataFrame(out, ENTITY_SCHEMA)
