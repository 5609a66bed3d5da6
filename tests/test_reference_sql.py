"""Each job whose result SQL can state exactly is compared with its reference SQL.

The reference SQL runs in DuckDB over the same staged tables, registered as views
under their own names; results are compared as multisets of rows.
"""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from rackbook import queries as Q
from rackbook import reference_sql as S

CASES = {
    "clean_text": (Q.clean_text, S.CELL_TEXT_CLEANED_SQL),
    "clean_id": (Q.clean_id, S.ID_CELLS_CLEANED_SQL),
    "coerce_vlan": (Q.coerce_vlan, S.VLAN_CELLS_AS_INTEGERS_SQL),
    "drop_blank_rows": (Q.drop_blank_rows, S.NON_BLANK_ROWS_SQL),
    "require_id": (Q.require_id, S.ROWS_WITH_ID_SQL),
    "external_id": (Q.external_id, S.SITE_EXTERNAL_IDS_SQL),
    "dedupe_keep_first": (Q.dedupe_keep_first, S.FIRST_ROW_PER_ID_SQL),
    "dedupe_keep_last": (Q.dedupe_keep_last, S.LAST_ROW_PER_ID_SQL),
    "effective_runs": (Q.effective_runs, S.EFFECTIVE_RUN_PER_REQUEST_SQL),
    "count_catalog_entities": (Q.count_catalog_entities, S.ENTITIES_PER_KIND_SQL),
    "dialect_mix": (Q.dialect_mix, S.NAMESPACE_SPELLINGS_SQL),
    "resolve_sheets": (Q.resolve_sheets, S.RECOGNISED_SHEETS_SQL),
    "validate_structure": (Q.validate_structure, S.SHEET_STRUCTURE_STATUS_SQL),
    "route_sheets": (Q.route_sheets, S.SHEETS_PER_EXPORT_TARGET_SQL),
    "split_ids": (Q.split_ids, S.ID_LISTS_PARSED_SQL),
    "split_locations": (Q.split_locations, S.LOCATION_LISTS_PARSED_SQL),
    "location_from_network": (Q.location_from_network, S.NETWORK_LOCATIONS_SQL),
    "canonical_service_type": (Q.canonical_service_type, S.SERVICE_TYPES_CANONICAL_SQL),
    "orphan_site_refs": (Q.orphan_site_refs, S.SITE_REFERENCES_WITHOUT_PARENT_SQL),
    "devices_by_region": (Q.devices_by_region, S.DEVICES_PER_REGION_SQL),
    "network_usage": (Q.network_usage, S.NETWORK_REFERENCE_COUNTS_SQL),
    "service_type_mix": (Q.service_type_mix, S.SERVICES_PER_TYPE_SQL),
    "approx_distinct_ids": (Q.approx_distinct_ids, S.DISTINCT_IDS_PER_SHEET_SQL),
}

TABLES = ("sheet_rows", "sheet_headers", "workbook_files", "catalog_entities", "run_requests")


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def duck_rows(base: str, sql: str) -> Counter:
    con = duckdb.connect()
    for t in TABLES:
        if os.path.exists(f"{base}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return Counter(_norm(tuple(r)) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, sample, name):
    base = os.path.join(data_root, sample)
    job, sql = CASES[name]
    got = Counter(_norm(tuple(r)) for r in job(spark, base).collect())
    want = duck_rows(base, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (name, list(missing.items())[:3], list(extra.items())[:3])
