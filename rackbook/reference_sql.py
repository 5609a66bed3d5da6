"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state exactly.

Each constant is one query over the staged tables registered as views under their
own names (``sheet_rows``, ``catalog_entities``, ``run_requests`` ...).  They restate
the rules of :mod:`rackbook.registry` independently of the Spark plans, so the test
suite can compare each job with its statement.  The SQL text is assembled from the
registry's vocabularies, so the two never drift apart.
"""

from __future__ import annotations

from rackbook import registry as R


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _in_list(values) -> str:
    return ", ".join(_q(v) for v in values)


# Whitespace of cell text: TAB..CR, U+001C..U+001F, NEL and every space separator.
_WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Zs}]+"


def clean_text_sql(raw: str) -> str:
    """SQL expression of the cleaned text of ``raw``."""
    t = f"trim(regexp_replace({raw}, '{_WS}', ' ', 'g'))"
    return (f"(CASE WHEN {raw} IS NULL THEN NULL WHEN {t} = '' OR lower({t}) IN ({_in_list(R.NA_WORDS)}) "
            f"OR {raw} IN ({_in_list(R.NA_CELL_TEXTS)}) THEN NULL ELSE {t} END)")


def clean_id_sql(raw: str) -> str:
    return f"replace({clean_text_sql(raw)}, ' ', '')"


def _canonical_sheet_sql(col: str) -> str:
    alias = " ".join(f"WHEN {_q(a)} THEN {_q(c)}" for a, c in R.SHEET_ALIASES.items())
    return f"(CASE {col} {alias} ELSE {col} END)"


def _id_raw_sql(sheet: str) -> str:
    first, second = R.HEADER_ALTERNATIVES["device_id"]
    whens = []
    for s, f in R.SHEET_ID_FIELD.items():
        if f == "device_id":
            whens.append(f"WHEN {_q(s)} THEN (CASE WHEN map_contains(cells, {_q(first)}) THEN cells[{_q(first)}] "
                         f"ELSE cells[{_q(second)}] END)")
        else:
            whens.append(f"WHEN {_q(s)} THEN cells[{_q(f)}]")
    return f"(CASE {sheet} {' '.join(whens)} END)"


# Rows of the canonical sheets, each row_id once, with the canonical sheet and cleaned ID.
_CANONICAL_ROWS = f"""
once AS (SELECT * FROM sheet_rows QUALIFY row_number() OVER (PARTITION BY row_id) = 1),
named AS (SELECT *, {_canonical_sheet_sql('sheet')} AS csheet FROM once),
canon AS (
  SELECT row_id, catalog, file_ord, sheet_ord, row_ord, csheet AS sheet, {clean_id_sql(_id_raw_sql('csheet'))} AS id
  FROM named WHERE csheet IN ({_in_list(R.CANONICAL_SHEETS)})
)"""

CELL_TEXT_CLEANED_SQL = f"""
WITH once AS (SELECT row_id, cells FROM sheet_rows QUALIFY row_number() OVER (PARTITION BY row_id) = 1),
cells AS (SELECT row_id, unnest(map_keys(cells)) AS header, unnest(map_values(cells)) AS raw FROM once)
SELECT row_id, header, raw, {clean_text_sql('raw')} AS clean FROM cells
"""

ID_CELLS_CLEANED_SQL = f"""
WITH once AS (SELECT row_id, cells FROM sheet_rows QUALIFY row_number() OVER (PARTITION BY row_id) = 1),
cells AS (SELECT row_id, unnest(map_keys(cells)) AS header, unnest(map_values(cells)) AS raw FROM once)
SELECT row_id, header, raw, {clean_id_sql('raw')} AS clean_id FROM cells
WHERE header IN ({_in_list(R.ID_HEADERS)})
"""

VLAN_CELLS_AS_INTEGERS_SQL = f"""
WITH once AS (SELECT row_id, cells FROM sheet_rows QUALIFY row_number() OVER (PARTITION BY row_id) = 1),
v AS (SELECT row_id, cells['VLAN'] AS raw, {clean_text_sql("cells['VLAN']")} AS t FROM once
      WHERE map_contains(cells, 'VLAN'))
SELECT row_id, raw,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trunc(TRY_CAST(t AS DOUBLE)) AS BIGINT) END AS vlan
FROM v
"""

NON_BLANK_ROWS_SQL = """
SELECT row_id, catalog, file, sheet, row_ord FROM sheet_rows
WHERE len(list_filter(map_values(cells), lambda x: x IS NOT NULL)) > 0
QUALIFY row_number() OVER (PARTITION BY row_id) = 1
"""

ROWS_WITH_ID_SQL = f"""
WITH {_CANONICAL_ROWS}
SELECT row_id, catalog, sheet, id FROM canon WHERE id IS NOT NULL
"""

SITE_EXTERNAL_IDS_SQL = f"""
WITH {_CANONICAL_ROWS}
SELECT row_id, id, CASE WHEN strpos(id, '.') > 0 THEN regexp_extract(id, '[^.]*$') ELSE id END AS external_id
FROM canon WHERE id IS NOT NULL AND sheet IN ('Регионы', 'AZ', 'DC', 'Офисы')
"""

_SHEET_IDS = f"""
WITH {_CANONICAL_ROWS},
ids AS (SELECT * FROM canon WHERE id IS NOT NULL AND sheet <> 'Тех. сервисы')"""

FIRST_ROW_PER_ID_SQL = f"""
{_SHEET_IDS}
SELECT catalog, sheet, id,
       arg_min(row_id, (file_ord, sheet_ord, row_ord, row_id)) AS winner_row_id,
       count(*) - 1 AS n_dropped
FROM ids GROUP BY catalog, sheet, id
"""

LAST_ROW_PER_ID_SQL = f"""
{_SHEET_IDS}
SELECT catalog, sheet, id,
       arg_max(row_id, (file_ord, sheet_ord, row_ord, row_id)) AS winner_row_id,
       arg_min(row_id, (file_ord, sheet_ord, row_ord, row_id)) AS first_row_id,
       count(*) AS n
FROM ids GROUP BY catalog, sheet, id
"""

EFFECTIVE_RUN_PER_REQUEST_SQL = """
SELECT catalog, action, profile, request_id, force, accept_warnings, targets, n_requests FROM (
  SELECT *, count(*) OVER (PARTITION BY catalog, action, profile) AS n_requests,
         row_number() OVER (PARTITION BY catalog, action, profile
                            ORDER BY attempt DESC, requested_at DESC, request_id DESC) AS pick
  FROM run_requests)
WHERE pick = 1
"""


def _kind_of_suffix_sql(suffix: str) -> str:
    pairs = {}
    for k in R.KINDS:
        pairs.setdefault(k.v1_suffix, k.name)
        pairs.setdefault(k.v2_suffix, k.name)
    whens = " ".join(f"WHEN {_q(s)} THEN {_q(n)}" for s, n in sorted(pairs.items()))
    return f"(CASE WHEN {suffix} LIKE 'reverse.%' THEN 'reverse' ELSE (CASE {suffix} {whens} END) END)"


ENTITIES_PER_KIND_SQL = f"""
WITH once AS (SELECT * FROM catalog_entities QUALIFY row_number() OVER (PARTITION BY entity_row_id) = 1),
s AS (SELECT catalog,
             CASE WHEN starts_with(namespace, 'seaf.company.ta.') THEN substr(namespace, 17)
                  WHEN starts_with(namespace, 'seaf.ta.') THEN substr(namespace, 9) END AS suffix
      FROM once WHERE entity_id IS NOT NULL AND namespace IS NOT NULL),
k AS (SELECT catalog, {_kind_of_suffix_sql('suffix')} AS kind FROM s WHERE suffix IS NOT NULL)
SELECT catalog, kind, count(*) AS n FROM k WHERE kind IS NOT NULL GROUP BY catalog, kind
"""

_V1_NAMES = sorted({R.V1_PREFIX + k.v1_suffix for k in R.KINDS})
_V2_NAMES = sorted({R.V2_PREFIX + k.v2_suffix for k in R.KINDS})
_ALIAS_NAMES = sorted({R.V1_PREFIX + k.v2_suffix for k in R.KINDS} - set(_V1_NAMES))

NAMESPACE_SPELLINGS_SQL = f"""
WITH once AS (SELECT * FROM catalog_entities QUALIFY row_number() OVER (PARTITION BY entity_row_id) = 1),
s AS (SELECT catalog, file,
             CASE WHEN namespace IN ({_in_list(_V1_NAMES)}) THEN 'v1'
                  WHEN namespace IN ({_in_list(_V2_NAMES)}) THEN 'v2'
                  WHEN namespace IN ({_in_list(_ALIAS_NAMES)}) THEN 'alias'
                  WHEN starts_with(namespace, 'seaf.ta.reverse.') THEN 'reverse'
                  ELSE 'other' END AS spelling
      FROM once WHERE entity_id IS NOT NULL AND namespace IS NOT NULL)
SELECT catalog, spelling, count(*) AS n, count(DISTINCT file) AS n_files FROM s GROUP BY catalog, spelling
"""

_CANONICAL_LIST = _in_list(R.CANONICAL_SHEETS)

RECOGNISED_SHEETS_SQL = f"""
WITH h AS (SELECT *, {_canonical_sheet_sql('sheet')} AS canonical FROM sheet_headers)
SELECT header_id, catalog, file, sheet, canonical,
       sheet_ord = min(sheet_ord) OVER (PARTITION BY file_id, canonical) AS used
FROM h WHERE canonical IN ({_CANONICAL_LIST})
"""


def _contract_values() -> str:
    rows = []
    for dialect, sheets in R.DIALECT_SHEETS.items():
        for s in sheets:
            mandatory, optional = R.SHEET_CONTRACT[s]
            rows.append(f"({_q(dialect)}, {_q(s)}, [{_in_list(mandatory)}]::VARCHAR[], [{_in_list(optional)}]::VARCHAR[])")
    return ", ".join(rows)


SHEET_STRUCTURE_STATUS_SQL = f"""
WITH h AS (SELECT *, {_canonical_sheet_sql('sheet')} AS canonical FROM sheet_headers),
used AS (SELECT * FROM h WHERE canonical IN ({_CANONICAL_LIST})
         QUALIFY sheet_ord = min(sheet_ord) OVER (PARTITION BY file_id, canonical)),
readable AS (SELECT file_id FROM workbook_files WHERE readable),
contract(dialect, canonical, mandatory, optional) AS (VALUES {_contract_values()}),
checked AS (
  SELECT u.file_id, c.dialect, u.sheet,
         list_sort(list_filter(c.mandatory, lambda x: NOT list_contains(u.headers, x))) AS miss_m,
         list_sort(list_filter(c.optional, lambda x: NOT list_contains(u.headers, x))) AS miss_o
  FROM used u JOIN contract c USING (canonical) WHERE u.file_id IN (SELECT file_id FROM readable)),
sheets AS (
  SELECT file_id, dialect, sheet,
         CASE WHEN len(miss_m) > 0 THEN 'CRITICAL' WHEN len(miss_o) > 0 THEN 'WARN' ELSE 'OK' END AS status,
         CASE WHEN len(miss_m) > 0 THEN miss_m WHEN len(miss_o) > 0 THEN miss_o ELSE []::VARCHAR[] END AS missing
  FROM checked),
none AS (
  SELECT r.file_id, d.dialect, NULL::VARCHAR AS sheet, 'CRITICAL' AS status, []::VARCHAR[] AS missing
  FROM readable r CROSS JOIN (VALUES ('v1'), ('v2')) d(dialect)
  WHERE NOT EXISTS (SELECT 1 FROM checked c WHERE c.file_id = r.file_id AND c.dialect = d.dialect))
SELECT * FROM sheets UNION ALL SELECT * FROM none
"""


def _route_values() -> str:
    rows = []
    tech_exact = {"v1": ["services.xlsx"], "v2_basic": ["services.xlsx"],
                  "v2_full": ["services.xlsx", "ta_services.xlsx"]}
    last = {"v1": "link", "v2_basic": "tech", "v2_full": "reverse"}
    for profile in ("v1", "v2_basic", "v2_full"):
        for rule, token, sheets in R.ROUTES:
            for s in sheets:
                if not (s == "Сетевые устройства" and profile == "v1"):
                    exact = tech_exact[profile] if rule == "tech" else []
                    rows.append(f"({_q(profile)}, {_q(token)}, [{_in_list(exact)}]::VARCHAR[], {_q(s)})")
            if rule == last[profile]:
                break
    return ", ".join(rows)


SHEETS_PER_EXPORT_TARGET_SQL = f"""
WITH runs AS ({EFFECTIVE_RUN_PER_REQUEST_SQL}),
t AS (SELECT request_id, profile, unnest(targets) AS target FROM runs WHERE action = 'export'),
routes(profile, token, exact, sheet) AS (VALUES {_route_values()})
SELECT DISTINCT t.request_id, t.target, r.sheet
FROM t JOIN routes r ON t.profile = r.profile
 AND (contains(lower(t.target), r.token) OR list_contains(r.exact, lower(t.target)))
"""

ROWS_PER_INGEST_DAY_SQL = """
WITH once AS (SELECT row_id, catalog, ingested_at, edited_at FROM sheet_rows
              QUALIFY row_number() OVER (PARTITION BY row_id) = 1)
SELECT catalog, CAST(ingested_at AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE ingested_at > edited_at + INTERVAL 24 HOUR) AS n_late
FROM once GROUP BY catalog, CAST(ingested_at AS DATE)
"""

LATEST_WORKBOOK_VERSION_ROWS_SQL = """
WITH once AS (SELECT * FROM sheet_rows QUALIFY row_number() OVER (PARTITION BY row_id) = 1)
SELECT row_id, catalog, file, sheet, row_ord, cells, edited_at FROM once
QUALIFY edited_at = max(edited_at) OVER (PARTITION BY catalog, file)
"""

_ID_LIST_HEADERS = ("Подключенные сети", "Подключенные сети (список)", "Подключен к сети", "Подключен к  сети",
                    "Сети", "Сетевой сегмент/зона", "Сетевой сегмент/зона(ID)")
_NETWORK_REF_HEADERS = _ID_LIST_HEADERS[:5]


def split_ids_sql(raw: str) -> str:
    """SQL expression of the ID list parsed from ``raw``: lines, one bullet, ``,``/``;`` pieces."""
    pieces = (f"flatten(list_transform(regexp_split_to_array({raw}, '[\\r\\n]'), lambda line: "
              f"list_transform(regexp_split_to_array(regexp_replace(line, '^{_WS[:-1]}*-?', ''), '[,;]'), "
              f"lambda piece: {clean_id_sql('piece')})))")
    return f"(CASE WHEN {raw} IS NULL THEN []::VARCHAR[] ELSE list_filter({pieces}, lambda x: x IS NOT NULL) END)"


def _cells_of(headers) -> str:
    return f"""
WITH once AS (SELECT row_id, cells FROM sheet_rows QUALIFY row_number() OVER (PARTITION BY row_id) = 1),
cells AS (SELECT row_id, unnest(map_keys(cells)) AS header, unnest(map_values(cells)) AS raw FROM once),
picked AS (SELECT * FROM cells WHERE header IN ({_in_list(headers)}))"""


ID_LISTS_PARSED_SQL = f"""{_cells_of(_ID_LIST_HEADERS)}
SELECT row_id, header, raw, {split_ids_sql('raw')} AS ids FROM picked
"""

_LOCATION_PIECES = (f"list_filter(list_transform(regexp_split_to_array(t, '[,; ]+'), "
                    f"lambda piece: {clean_id_sql('piece')}), lambda x: x IS NOT NULL)")

LOCATION_LISTS_PARSED_SQL = f"""{_cells_of(('Расположение', 'Локация', 'ЦОД'))},
cleaned AS (SELECT row_id, header, raw, {clean_text_sql('raw')} AS t FROM picked)
SELECT row_id, header, raw, CASE WHEN t IS NULL THEN []::VARCHAR[] ELSE {_LOCATION_PIECES} END AS locations
FROM cleaned
"""

NETWORK_LOCATIONS_SQL = f"""{_cells_of(_NETWORK_REF_HEADERS)},
ids AS (SELECT row_id, header, {split_ids_sql('raw')} AS ids FROM picked),
elems AS (SELECT row_id, header, unnest(range(len(ids))) AS pos, unnest(ids) AS network_id FROM ids),
parts AS (SELECT *, split_part(network_id, '.', 1) AS prefix, string_split(network_id, '.') AS segs,
                 regexp_extract(network_id, '\\.dc([0-9]+)', 1) AS dc FROM elems),
nxt AS (SELECT *, list_position(segs, 'office') AS op FROM parts)
SELECT row_id, header, CAST(pos AS INTEGER) AS pos, network_id,
       CASE WHEN dc <> '' THEN prefix || '.dc.' || dc
            WHEN regexp_matches(network_id, '\\.office\\.[a-zA-Z0-9-]') AND op > 0 THEN
                 CASE WHEN segs[op + 1] IS NULL OR segs[op + 1] IN ('lan', 'wan') THEN prefix || '.office'
                      ELSE prefix || '.office.' || segs[op + 1] END
       END AS location
FROM nxt
"""


def _fold_sql(x: str) -> str:
    """Latin look-alikes folded to Cyrillic, whitespace runs collapsed, ends trimmed."""
    folded = f"translate({x}, {_q(R.HOMOGLYPHS_LATIN)}, {_q(R.HOMOGLYPHS_CYRILLIC)})"
    return f"trim(regexp_replace({folded}, '{_WS}', ' ', 'g'))"


_ALLOWED_VALUES = ", ".join(f"({_q(v)})" for v in R.SERVICE_TYPES)
_SYNONYM_VALUES = ", ".join(f"({_q(s)}, {_q(v)})" for s, v in R.SERVICE_TYPE_SYNONYMS.items())

SERVICE_TYPES_CANONICAL_SQL = f"""
WITH once AS (SELECT row_id, cells FROM sheet_rows QUALIFY row_number() OVER (PARTITION BY row_id) = 1),
r AS (SELECT row_id, coalesce({clean_text_sql("cells['Тип сервиса']")}, {clean_text_sql("cells['Класс']")}) AS svc
      FROM once WHERE map_contains(cells, 'Тип сервиса')),
allowed(v) AS (VALUES {_ALLOWED_VALUES}),
synonyms(s, v) AS (VALUES {_SYNONYM_VALUES})
SELECT r.row_id, r.svc,
       coalesce((SELECT min(a.v) FROM allowed a WHERE {_fold_sql('a.v')} = {_fold_sql('r.svc')}),
                (SELECT min(y.v) FROM synonyms y WHERE y.s = r.svc),
                {_q(R.DEFAULT_SERVICE_TYPE)}) AS service_type
FROM r
"""

SITE_REFERENCES_WITHOUT_PARENT_SQL = f"""
WITH {_CANONICAL_ROWS},
firsts AS (
  SELECT catalog, sheet, id, arg_min(row_id, (file_ord, sheet_ord, row_ord, row_id)) AS row_id
  FROM canon WHERE id IS NOT NULL AND sheet IN ('Регионы', 'AZ', 'DC', 'Офисы') GROUP BY catalog, sheet, id),
sites AS (SELECT f.catalog, f.sheet, f.id, o.cells FROM firsts f JOIN once o USING (row_id)),
children AS (
  SELECT catalog, 'dc_az' AS child_kind, id AS child_id, {clean_id_sql("cells['Регион']")} AS ref, 'Регионы' AS parent
  FROM sites WHERE sheet = 'AZ'
  UNION ALL
  SELECT catalog, 'dc', id, {clean_id_sql("cells['AZ']")}, 'AZ' FROM sites WHERE sheet = 'DC'
  UNION ALL
  SELECT catalog, 'office', id, {clean_id_sql("cells['Регион']")}, 'Регионы' FROM sites WHERE sheet = 'Офисы')
SELECT c.catalog, c.child_kind, c.child_id, c.ref FROM children c
WHERE c.ref IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sites p WHERE p.catalog = c.catalog AND p.sheet = c.parent AND p.id = c.ref)
"""

DEVICES_PER_REGION_SQL = f"""
WITH {_CANONICAL_ROWS},
firsts AS (
  SELECT catalog, sheet, id, arg_min(row_id, (file_ord, sheet_ord, row_ord, row_id)) AS row_id,
         min((file_ord, sheet_ord, row_ord, row_id)) AS ord
  FROM canon WHERE id IS NOT NULL AND sheet IN ('AZ', 'DC', 'Сетевые устройства') GROUP BY catalog, sheet, id),
sites AS (SELECT f.catalog, f.sheet, f.id, f.ord, o.cells FROM firsts f JOIN once o USING (row_id)),
dev AS (
  SELECT catalog, id, ord, t,
         CASE WHEN t IS NULL THEN []::VARCHAR[] ELSE {_LOCATION_PIECES} END AS locs
  FROM (SELECT *, {clean_text_sql("cells['Расположение']")} AS t FROM sites WHERE sheet = 'Сетевые устройства')),
fanned AS (
  SELECT catalog, ord, 0 AS pos, id AS entity_id, locs[1] AS location FROM dev WHERE len(locs) < 2
  UNION ALL
  SELECT catalog, ord, pos, id || '-' || regexp_extract(loc, '[^.]*$') AS entity_id, loc AS location
  FROM (SELECT catalog, ord, id, unnest(range(len(locs))) AS pos, unnest(locs) AS loc FROM dev WHERE len(locs) >= 2)),
devices AS (SELECT catalog, entity_id, arg_max(location, (ord, pos)) AS location FROM fanned GROUP BY catalog, entity_id),
dcs AS (SELECT catalog, id, {clean_id_sql("cells['AZ']")} AS az FROM sites WHERE sheet = 'DC'),
zones AS (SELECT catalog, id, {clean_id_sql("cells['Регион']")} AS region FROM sites WHERE sheet = 'AZ')
SELECT d.catalog, z.region, count(*) AS n_devices
FROM devices d LEFT JOIN dcs c ON c.catalog = d.catalog AND c.id = d.location
LEFT JOIN zones z ON z.catalog = d.catalog AND z.id = c.az
GROUP BY d.catalog, z.region
"""


def _alt_cell_sql(field: str) -> str:
    first, second = R.HEADER_ALTERNATIVES[field]
    return f"(CASE WHEN map_contains(cells, {_q(first)}) THEN cells[{_q(first)}] ELSE cells[{_q(second)}] END)"


NETWORK_REFERENCE_COUNTS_SQL = f"""
WITH {_CANONICAL_ROWS},
ided AS (SELECT c.*, o.cells FROM canon c JOIN once o USING (row_id)
         WHERE c.id IS NOT NULL AND c.sheet IN ('Сети', 'Сетевые устройства', 'Сервисы КБ', 'Тех. сервисы')),
firsts AS (SELECT * FROM ided WHERE sheet IN ('Сетевые устройства', 'Сервисы КБ')
           QUALIFY row_number() OVER (PARTITION BY catalog, sheet, id
                                      ORDER BY file_ord, sheet_ord, row_ord, row_id) = 1),
refs AS (
  SELECT catalog, id, 'd' AS t, unnest({split_ids_sql(_alt_cell_sql('device_networks'))}) AS network_id
  FROM firsts WHERE sheet = 'Сетевые устройства'
  UNION ALL
  SELECT catalog, id, 'k', unnest({split_ids_sql("cells['Подключенные сети']")}) FROM firsts WHERE sheet = 'Сервисы КБ'
  UNION ALL
  SELECT catalog, id, 's', unnest({split_ids_sql(_alt_cell_sql('service_networks'))}) FROM ided
  WHERE sheet = 'Тех. сервисы'),
nets AS (SELECT DISTINCT catalog, id AS network_id FROM ided WHERE sheet = 'Сети')
SELECT n.catalog, n.network_id,
       count(DISTINCT r.id) FILTER (WHERE r.t = 'd') AS n_devices,
       count(DISTINCT r.id) FILTER (WHERE r.t = 'k') AS n_kb,
       count(DISTINCT r.id) FILTER (WHERE r.t = 's') AS n_services
FROM nets n LEFT JOIN refs r ON r.catalog = n.catalog AND r.network_id = n.network_id
GROUP BY n.catalog, n.network_id
"""


def _canonical_type_sql(x: str) -> str:
    return (f"coalesce((SELECT min(a.v) FROM (VALUES {_ALLOWED_VALUES}) a(v) WHERE {_fold_sql('a.v')} = {_fold_sql(x)}), "
            f"(SELECT min(y.v) FROM (VALUES {_SYNONYM_VALUES}) y(s, v) WHERE y.s = {x}), "
            f"{_q(R.DEFAULT_SERVICE_TYPE)})")


SERVICES_PER_TYPE_SQL = f"""
WITH {_CANONICAL_ROWS},
svc AS (
  SELECT c.catalog, c.id, c.file_ord, c.sheet_ord, c.row_ord, c.row_id,
         {clean_text_sql("o.cells['Класс']")} AS cls,
         coalesce({clean_text_sql("o.cells['Тип сервиса']")}, {clean_text_sql("o.cells['Класс']")}) AS svc,
         lower({clean_text_sql("o.cells['Тип резервирования']")}) AS reservation
  FROM canon c JOIN once o USING (row_id) WHERE c.sheet = 'Тех. сервисы' AND c.id IS NOT NULL),
kinds AS (
  SELECT *, CASE WHEN svc IN ({_in_list(R.MONITORING_TYPES)}) THEN 'monitoring'
                 WHEN svc IN ({_in_list(R.BACKUP_TYPES)}) THEN 'backup'
                 WHEN cls = 'Cluster' OR reservation IN ({_in_list(R.CLUSTER_RESERVATIONS)}) THEN 'cluster'
                 ELSE 'compute_service' END AS kind
  FROM svc),
services AS (SELECT catalog, kind, id, arg_min_null(svc, (file_ord, sheet_ord, row_ord, row_id)) AS svc
             FROM kinds GROUP BY catalog, kind, id)
SELECT catalog, kind,
       CASE WHEN kind IN ('compute_service', 'cluster') THEN {_canonical_type_sql('svc')} END AS service_type,
       count(*) AS n
FROM services GROUP BY ALL
"""


DISTINCT_IDS_PER_SHEET_SQL = f"""
WITH {_CANONICAL_ROWS}
SELECT catalog, sheet, count(DISTINCT id) AS approx_ids
FROM canon WHERE id IS NOT NULL
GROUP BY catalog, sheet
"""
