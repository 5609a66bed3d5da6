"""Named jobs over a folder of staged catalog tables.

Every function takes a :class:`SparkSession` and the folder holding the staged
tables, and returns a lazily planned DataFrame.  The function names are the job
names used by the command line and the benchmark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackbook import registry as R
from rackbook.functions import attrs as A
from rackbook.functions import cleanse as C
from rackbook.operators import analytics as AN
from rackbook.operators import changes as CH
from rackbook.operators import exporters as X
from rackbook.operators import impact as IM
from rackbook.operators import importers as I
from rackbook.operators import migrate as M
from rackbook.operators import networks as N
from rackbook.operators import quality as Q
from rackbook.operators import reconcile as REC
from rackbook.operators import sheets as S
from rackbook.plans import jobs as J
from rackbook.session import scratch_path
from rackbook.sources import tables as T


def _rows(spark, base) -> DataFrame:
    return T.read_table(spark, base, "sheet_rows")


def _canon(spark, base, only: tuple[str, ...] | None = None) -> DataFrame:
    return S.canonical_rows(_rows(spark, base), only=only)


def _ents(spark, base) -> DataFrame:
    return T.catalog_entities(spark, base)


def _tagged(spark, base) -> DataFrame:
    return X.tag_kinds(X.with_variant(_ents(spark, base)))


# ---------------------------------------------------------------------------
# Cell cleansing
# ---------------------------------------------------------------------------

def _cells(spark, base, headers: tuple[str, ...] | None = None) -> DataFrame:
    rows = T.read_table(spark, base, "sheet_rows").select("row_id", "cells")
    if headers is not None:  # drop other cells before replays are removed, which shuffles
        rows = rows.withColumn("cells", F.map_filter("cells", lambda header, _: header.isin(*headers))).filter(F.size("cells") > 0)
    return T.once(rows, "row_id").select("row_id", F.explode("cells").alias("header", "raw"))


def clean_text(spark: SparkSession, base: str) -> DataFrame:
    return _cells(spark, base).select("row_id", "header", "raw", C.clean_text("raw").alias("clean"))


def clean_id(spark: SparkSession, base: str) -> DataFrame:
    return _cells(spark, base, R.ID_HEADERS).select("row_id", "header", "raw", C.clean_id("raw").alias("clean_id"))


_ID_LIST_HEADERS = ("Подключенные сети", "Подключенные сети (список)", "Подключен к сети", "Подключен к  сети",
                    "Сети", "Сетевой сегмент/зона", "Сетевой сегмент/зона(ID)")


def split_ids(spark: SparkSession, base: str) -> DataFrame:
    return _cells(spark, base, _ID_LIST_HEADERS).select("row_id", "header", "raw", C.split_ids("raw").alias("ids"))


def split_locations(spark: SparkSession, base: str) -> DataFrame:
    return _cells(spark, base, ("Расположение", "Локация", "ЦОД")).select(
        "row_id", "header", "raw", C.split_locations("raw").alias("locations"))


def coerce_vlan(spark: SparkSession, base: str) -> DataFrame:
    return _cells(spark, base, ("VLAN",)).select("row_id", "raw", C.coerce_vlan("raw").alias("vlan"))


def fold_homoglyphs(spark: SparkSession, base: str) -> DataFrame:
    sheet = (_cells(spark, base, ("Тип сервиса",))
             .select(F.lit("sheet").alias("source"), F.col("row_id").cast("string").alias("ref"),
                     F.col("raw").alias("value")))
    sheet = sheet.withColumn("folded", C.fold_homoglyphs("value"))
    ents = _ents(spark, base).withColumn("v", A.parse("attrs"))
    st = A.value(F.col("v"), "service_type")
    yaml = (ents.filter(st.isNotNull())
            .select(F.lit("yaml").alias("source"), F.col("entity_row_id").cast("string").alias("ref"),
                    A.text(F.col("v"), "service_type").alias("value"),
                    (F.schema_of_variant(st) == "STRING").alias("_is_str")))
    yaml = yaml.withColumn("folded", F.when(F.col("_is_str"), C.fold_homoglyphs("value"))).drop("_is_str")
    return sheet.unionByName(yaml)


def canonical_service_type(spark: SparkSession, base: str) -> DataFrame:
    rows = T.sheet_rows(spark, base).filter(F.map_contains_key("cells", F.lit("Тип сервиса")))
    svc = F.coalesce(C.clean_text(S.cell("Тип сервиса")), C.clean_text(S.cell("Класс")))
    return rows.select("row_id", svc.alias("svc")).select(
        "row_id", "svc", C.canonical_service_type(F.col("svc")).alias("service_type"))


def location_from_network(spark: SparkSession, base: str) -> DataFrame:
    headers = ("Подключенные сети", "Подключенные сети (список)", "Подключен к сети", "Подключен к  сети", "Сети")
    return (_cells(spark, base, headers)
            .select("row_id", "header", F.posexplode(C.split_ids("raw")).alias("pos", "network_id"))
            .withColumn("location", C.location_from_network("network_id")))


def external_id(spark: SparkSession, base: str) -> DataFrame:
    rows = S.require_id(_canon(spark, base).filter(F.col("sheet").isin("Регионы", "AZ", "DC", "Офисы")))
    return rows.select("row_id", "id", C.external_id("id").alias("external_id"))


# ---------------------------------------------------------------------------
# Rows and sheets
# ---------------------------------------------------------------------------

def scan_workbooks(spark: SparkSession, base: str) -> DataFrame:
    return T.scan_workbooks(_rows(spark, base), T.read_table(spark, base, "workbook_files"))


def scan_catalog(spark: SparkSession, base: str) -> DataFrame:
    return T.scan_catalog(T.read_table(spark, base, "catalog_entities"))


def ingest_rejects(spark: SparkSession, base: str) -> DataFrame:
    return T.ingest_rejects(T.read_table(spark, base, "workbook_files"), _ents(spark, base))


def drop_blank_rows(spark: SparkSession, base: str) -> DataFrame:
    return S.drop_blank_rows(_rows(spark, base))


def require_id(spark: SparkSession, base: str) -> DataFrame:
    return S.require_id(_canon(spark, base)).select("row_id", "catalog", "sheet", "id")


def resolve_sheets(spark: SparkSession, base: str) -> DataFrame:
    return S.resolve_sheets(T.read_table(spark, base, "sheet_headers")).select(
        "header_id", "catalog", "file", "sheet", "canonical", "used")


def resolve_headers(spark: SparkSession, base: str) -> DataFrame:
    return S.resolve_headers(_rows(spark, base))


def classify_services(spark: SparkSession, base: str) -> DataFrame:
    return I.service_rows(_canon(spark, base)).select("row_id", "dialect", "kind")


def infer_locations(spark: SparkSession, base: str) -> DataFrame:
    return I.service_rows(_canon(spark, base), ("v2",)).select("row_id", "locations")


def fan_out_locations(spark: SparkSession, base: str) -> DataFrame:
    return I.fan_out_locations(_canon(spark, base))


# ---------------------------------------------------------------------------
# Deduplication and merging
# ---------------------------------------------------------------------------

def _sheet_ids(spark, base) -> DataFrame:
    return S.require_id(_canon(spark, base).filter(F.col("sheet") != "Тех. сервисы"))


def dedupe_keep_last(spark: SparkSession, base: str) -> DataFrame:
    g = (_sheet_ids(spark, base).groupBy("catalog", "sheet", "id")
         .agg(F.max_by("row_id", "ord").alias("winner_row_id"), F.min_by("row_id", "ord").alias("first_row_id"),
              F.count(F.lit(1)).alias("n")))
    return g


def dedupe_keep_first(spark: SparkSession, base: str) -> DataFrame:
    return (_sheet_ids(spark, base).groupBy("catalog", "sheet", "id")
            .agg(F.min_by("row_id", "ord").alias("winner_row_id"), (F.count(F.lit(1)) - 1).alias("n_dropped")))


def merge_partial_services(spark: SparkSession, base: str) -> DataFrame:
    return I.merge_partial_services(I.service_rows(_canon(spark, base))).select(
        "catalog", "dialect", "kind", "id", "first_row_id", "n_rows", "networks", "locations")


# ---------------------------------------------------------------------------
# Entity builders
# ---------------------------------------------------------------------------

def import_regions(spark: SparkSession, base: str) -> DataFrame:
    return I.import_regions(_canon(spark, base)).select("catalog", "dialect", "id", "title", "description",
                                                        "external_id")


def import_zones(spark: SparkSession, base: str) -> DataFrame:
    return I.import_zones(_canon(spark, base)).select("catalog", "dialect", "id", "description", "external_id",
                                                      "region", "title", "vendor")


def import_datacenters(spark: SparkSession, base: str) -> DataFrame:
    return I.import_datacenters(_canon(spark, base)).select(
        "catalog", "dialect", "id", "address", "availabilityzone", "description", "external_id", "ownership",
        "rack_qty", "tier", "title", "type", "vendor")


def import_offices(spark: SparkSession, base: str) -> DataFrame:
    return I.import_offices(_canon(spark, base)).select("catalog", "dialect", "id", "address", "description",
                                                        "external_id", "region", "title")


def import_segments(spark: SparkSession, base: str) -> DataFrame:
    return I.import_segments(_canon(spark, base)).select("catalog", "dialect", "id", "title", "description",
                                                         "location", "zone")


def import_networks(spark: SparkSession, base: str) -> DataFrame:
    return I.import_networks(_canon(spark, base)).select(
        "catalog", "dialect", "id", "title", "description", "type", "location", "segment", "vlan", "ipnetwork",
        "lan_type", "wan_ip", "provider", "vrf")


def import_devices(spark: SparkSession, base: str) -> DataFrame:
    return I.import_devices(_canon(spark, base)).select(
        "catalog", "dialect", "entity_id", "title", "realization_type", "type", "network_connection", "segment",
        "model", "purpose", "address", "description", "location")


def import_components(spark: SparkSession, base: str) -> DataFrame:
    return I.import_components(_canon(spark, base)).select(
        "catalog", "kind", "entity_id", "title", "description", "type", "network_connection", "segment", "location")


def import_kb_services(spark: SparkSession, base: str) -> DataFrame:
    return I.import_kb_services(_canon(spark, base)).select(
        "catalog", "dialect", "id", "title", "description", "status", "technology", "software_name", "tag",
        "network_connection")


def import_tech_services(spark: SparkSession, base: str) -> DataFrame:
    return I.import_tech_services(_canon(spark, base)).select(
        "catalog", "dialect", "kind", "id", "title", "description", "network_connection", "location",
        "service_type", "reservation_type", "ha")


def overlay_devices(spark: SparkSession, base: str) -> DataFrame:
    rows = _canon(spark, base)
    return I.overlay_devices(I.import_devices(rows, ("v1",)), I.import_components(rows)).select(
        "catalog", "entity_id", "source", "title", "type", "network_connection", "segment", "location")


def partition_networks(spark: SparkSession, base: str) -> DataFrame:
    return I.partition_networks(I.import_networks(_canon(spark, base))).select(
        "catalog", "dialect", "id", "token", "file")


def location_token(spark: SparkSession, base: str) -> DataFrame:
    tokens = I.location_tokens(I.import_networks(_canon(spark, base)))
    return tokens.select("catalog", "network_id", "location", "token").dropDuplicates(
        ["catalog", "network_id", "location"])


# ---------------------------------------------------------------------------
# Quality
# ---------------------------------------------------------------------------

def effective_runs(spark: SparkSession, base: str) -> DataFrame:
    return Q.effective_runs(T.read_table(spark, base, "run_requests"))


def validate_structure(spark: SparkSession, base: str) -> DataFrame:
    return Q.validate_structure(T.read_table(spark, base, "sheet_headers"),
                                T.read_table(spark, base, "workbook_files"))


def admit_workbooks(spark: SparkSession, base: str) -> DataFrame:
    files = T.read_table(spark, base, "workbook_files")
    structure = Q.validate_structure(T.read_table(spark, base, "sheet_headers"), files)
    runs = Q.effective_runs(T.read_table(spark, base, "run_requests"))
    return Q.admit_workbooks(runs, files, structure).select("request_id", "path", "admitted", "reason") \
        .dropDuplicates(["request_id", "path"])


def duplicate_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every registration of an ID after its first, with the first one's sheet.

    The registrations (keys, row, sheet and position; no cells) are checkpointed to
    the shared checkpoint folder once, so the grouped first registration and the join
    back read that small table instead of scanning and de-replaying the sheet rows a
    second time.
    """
    scratch_path(spark, "registrations")  # ensures the checkpoint folder is set
    regs = Q.registrations(_canon(spark, base, Q.REGISTRATION_HEADERS)).checkpoint()
    return Q.duplicate_ids(regs).select("catalog", "dialect", "id", "row_id", "sheet", "first_sheet")


def dangling_network_refs(spark: SparkSession, base: str) -> DataFrame:
    return Q.dangling_network_refs(_canon(spark, base)).select(
        "catalog", "dialect", "owner_id", "row_id", F.col("pos").cast("int").alias("pos"), "network_id")


def findings_report(spark: SparkSession, base: str) -> DataFrame:
    rows = _canon(spark, base, Q.REGISTRATION_HEADERS + Q.NETWORK_REF_HEADERS)
    out = Q.findings_report(Q.duplicate_ids(Q.registrations(rows)), Q.dangling_network_refs(rows))
    return out.select("catalog", "dialect", "severity", "rule", "row_id", "detail", "n")


# ---------------------------------------------------------------------------
# Export side
# ---------------------------------------------------------------------------

def resolve_kinds(spark: SparkSession, base: str) -> DataFrame:
    return X.resolve_kinds(_ents(spark, base))


def route_sheets(spark: SparkSession, base: str) -> DataFrame:
    runs = Q.effective_runs(T.read_table(spark, base, "run_requests"))
    return X.route_sheets(runs).select("request_id", "target", "sheet")


def merge_shards(spark: SparkSession, base: str) -> DataFrame:
    tagged = X.tag_kinds(_ents(spark, base))
    return X.merge_shards(tagged).select("catalog", "entity_id", "attrs", "n_copies")


def _export(fn):
    def run(spark: SparkSession, base: str) -> DataFrame:
        df = fn(_tagged(spark, base))
        return df.drop("catalog", "file", "file_ord", "ns_ord", "entity_ord")
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


export_regions = _export(X.export_regions)
export_zones = _export(X.export_zones)
export_datacenters = _export(X.export_datacenters)
export_offices = _export(X.export_offices)
export_segments = _export(X.export_segments)
export_networks = _export(X.export_networks)
export_devices = _export(X.export_devices)
export_kb_services = _export(X.export_kb_services)
export_tech_services = _export(X.export_tech_services)
export_components = _export(X.export_components)
export_links = _export(X.export_links)
export_stands = _export(X.export_stands)
export_reverse = _export(X.export_reverse)


def format_list(spark: SparkSession, base: str) -> DataFrame:
    ents = _ents(spark, base).withColumn("v", A.parse("attrs"))
    keys = ("location", "segment", "network_connection", "target", "subnets")
    per = F.array(*[F.struct(F.lit(k).alias("attribute"), A.value(F.col("v"), k).alias("x")) for k in keys])
    return (ents.select("entity_row_id", F.explode(per).alias("p"))
            .filter(F.col("p.x").isNotNull())
            .select("entity_row_id", F.col("p.attribute").alias("attribute"),
                    A.format_list_value(F.col("p.x")).alias("text")))


def sanitize_records(spark: SparkSession, base: str) -> DataFrame:
    return M.sanitize_records(_ents(spark, base))


# ---------------------------------------------------------------------------
# Counting and reconciliation
# ---------------------------------------------------------------------------

def count_source_rows(spark: SparkSession, base: str) -> DataFrame:
    return REC.count_source_rows(_canon(spark, base)).select("catalog", "dialect", "kind", "n")


def count_catalog_entities(spark: SparkSession, base: str) -> DataFrame:
    return REC.count_catalog_entities(_ents(spark, base))


def reconcile_counts(spark: SparkSession, base: str) -> DataFrame:
    return AN.import_reconciliation(_canon(spark, base), "v2")


def count_exported_rows(spark: SparkSession, base: str) -> DataFrame:
    ents = _ents(spark, base)
    req = T.read_table(spark, base, "run_requests")
    parts = [REC.count_exported_rows(J.export_catalog(ents, req, p).rows.withColumn("profile", F.lit(p)))
             for p in R.EXPORT_PROFILES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def run_import(spark: SparkSession, base: str, dialect: str, out_root: str | None = None) -> J.ImportResult:
    """Run one dialect's import over every catalog and publish documents and reports.

    Outputs go to ``out_root`` (by default a new folder under the shared checkpoint
    folder); intermediate tables go to a new folder there as well.
    """
    from rackbook.session import scratch_path
    out = out_root or scratch_path(spark, f"catalog-{dialect}")
    return J.run_import(T.read_table(spark, base, "sheet_rows"), T.read_table(spark, base, "sheet_headers"),
                        T.read_table(spark, base, "workbook_files"), T.read_table(spark, base, "run_requests"),
                        T.read_table(spark, base, "catalog_entities"), dialect, out,
                        scratch_path(spark, f"import-{dialect}-work"))


def import_catalog_v1(spark: SparkSession, base: str) -> DataFrame:
    """Import every catalog into dialect-1 documents; one row per written entity and shard."""
    return run_import(spark, base, "v1").entities.select("catalog", "kind", "file", "entity_id", "attrs")


def import_catalog_v2(spark: SparkSession, base: str) -> DataFrame:
    """Import every catalog into dialect-2 documents; one row per written entity and shard."""
    return run_import(spark, base, "v2").entities.select("catalog", "kind", "file", "entity_id", "attrs")


def import_manifest(spark: SparkSession, base: str) -> DataFrame:
    """The manifest of each catalog's written documents, for both dialects' imports."""
    return run_import(spark, base, "v1").manifest.unionByName(run_import(spark, base, "v2").manifest)


def run_export(spark: SparkSession, base: str, profile: str, out_root: str | None = None) -> J.ExportResult:
    """Run one export profile over every catalog and publish workbooks and reports."""
    from rackbook.session import scratch_path
    out = out_root or scratch_path(spark, f"workbooks-{profile}")
    return J.run_export(T.read_table(spark, base, "catalog_entities"), T.read_table(spark, base, "run_requests"),
                        profile, out, scratch_path(spark, f"export-{profile}-work"))


def _export_job(profile):
    def run(spark: SparkSession, base: str) -> DataFrame:
        return run_export(spark, base, profile).rows.select("catalog", "workbook", "sheet", "row_key", "values")
    run.__name__ = f"export_catalog_{profile}"
    run.__doc__ = f"Render every catalog's requested workbooks with the {profile} profile and publish them."
    return run


export_catalog_v1 = _export_job("v1")
export_catalog_v2_basic = _export_job("v2_basic")
export_catalog_v2_full = _export_job("v2_full")


def migrate_v1_to_v2(spark: SparkSession, base: str) -> DataFrame:
    return M.migrate(_ents(spark, base), "v1_to_v2").documents


def migrate_v2_to_v1(spark: SparkSession, base: str) -> DataFrame:
    return M.migrate(_ents(spark, base), "v2_to_v1").documents


def migration_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Documents that each migration writes, per catalog; the manifests are published with the documents."""
    out = scratch_path(spark, "migration")
    for direction in M.DIRECTIONS:
        done = M.migrate(_ents(spark, base), direction)
        done.documents.write.parquet(f"{out}/{direction}/documents")
        M.manifest(spark.read.parquet(f"{out}/{direction}/documents"), direction).write.json(f"{out}/{direction}/manifest")
    return reduce(DataFrame.unionByName, [
        spark.read.schema("catalog string, files array<string>").json(f"{out}/{d}/manifest")
        .select("catalog", F.lit(d).alias("direction"), "files") for d in M.DIRECTIONS])


def diff_catalogs(spark: SparkSession, base: str, left: str | None = None, right: str | None = None) -> DataFrame:
    ents = _ents(spark, base)
    left, right = _pair(ents, left, right)
    return REC.diff_catalogs(ents, left, right)


def diff_workbooks(spark: SparkSession, base: str, left: str | None = None, right: str | None = None) -> DataFrame:
    headers = T.read_table(spark, base, "sheet_headers")
    left, right = _pair(headers, left, right)
    return REC.diff_workbooks(headers, T.read_table(spark, base, "sheet_rows"), left, right)


def _pair(df: DataFrame, left: str | None, right: str | None) -> tuple[str, str]:
    """Default comparison pair: the two smallest catalog names (an aggregate, not a scan)."""
    if left and right:
        return left, right
    names = df.groupBy().agg(F.min("catalog").alias("a")).first()["a"]
    second = df.filter(F.col("catalog") > names).groupBy().agg(F.min("catalog").alias("b")).first()["b"]
    return left or names, right or second


# ---------------------------------------------------------------------------
# Catalog analytics
# ---------------------------------------------------------------------------

def approx_distinct_ids(spark: SparkSession, base: str) -> DataFrame:
    return AN.approx_distinct_ids(_canon(spark, base))


def link_reachability(spark: SparkSession, base: str) -> DataFrame:
    return AN.link_reachability(_tagged(spark, base))


def devices_by_region(spark: SparkSession, base: str) -> DataFrame:
    return AN.devices_by_region(_canon(spark, base))


def service_type_mix(spark: SparkSession, base: str) -> DataFrame:
    return AN.service_type_mix(_canon(spark, base))


def dialect_mix(spark: SparkSession, base: str) -> DataFrame:
    return AN.dialect_mix(_ents(spark, base))


def dangling_link_ends(spark: SparkSession, base: str) -> DataFrame:
    return AN.dangling_link_ends(_ents(spark, base))


def orphan_site_refs(spark: SparkSession, base: str) -> DataFrame:
    return AN.orphan_site_refs(_canon(spark, base))


def network_usage(spark: SparkSession, base: str) -> DataFrame:
    return AN.network_usage(_canon(spark, base))


def catalog_quality_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return AN.catalog_quality_scorecard(T.read_table(spark, base, "workbook_files"),
                                        T.read_table(spark, base, "sheet_headers"),
                                        T.read_table(spark, base, "sheet_rows"))


def write_catalog(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Import every catalog (dialect 2) and publish its documents and manifest.

    Returns the summary of the written documents: catalog, file, rows, path, run.
    """
    return run_import(spark, base, "v2", out_root).documents


def write_workbooks(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Render the requested dialect-2 workbooks and publish them as XLSX files.

    Returns the summary of the written workbooks: catalog, file, rows, path, run.
    """
    return run_export(spark, base, "v2_full", out_root).workbooks


def roundtrip_audit(spark: SparkSession, base: str) -> DataFrame:
    return J.roundtrip_audit(_ents(spark, base))



# ---------------------------------------------------------------------------
# Changes and impact
# ---------------------------------------------------------------------------

def overlapping_networks(spark: SparkSession, base: str) -> DataFrame:
    """Networks of one catalog and VRF that claim the same addresses."""
    return N.overlapping_networks(I.import_networks(_canon(spark, base), ("v2",)))


def locate_device_addresses(spark: SparkSession, base: str) -> DataFrame:
    """The network that holds each device's address, and whether the device is connected to it."""
    rows = _canon(spark, base)
    return N.locate_device_addresses(I.import_devices(rows, ("v2",)), I.import_networks(rows, ("v2",)))


def entity_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every archived entity with the time it was valid."""
    return CH.entity_history(T.read_table(spark, base, "entity_snapshots"))


def catalog_growth(spark: SparkSession, base: str) -> DataFrame:
    """Entities added and removed per catalog and week."""
    return CH.catalog_growth(T.read_table(spark, base, "entity_snapshots"))


def workbook_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Days since each workbook's last save, and whether it changed since its last import."""
    return CH.workbook_freshness(*(T.read_table(spark, base, t) for t in ("workbook_files", "sheet_saves", "run_requests")))


def imported_entities(spark, base, dialect: str) -> DataFrame:
    """What the import of each catalog would write; nothing is published."""
    tables = [T.read_table(spark, base, t) for t in ("sheet_rows", "sheet_headers", "workbook_files", "run_requests")]
    rows = J.stage_rows(J.admitted_rows(*tables, dialect)[0], scratch_path(spark, f"preview-{dialect}"))
    return J.stored(J.import_entities(rows, dialect).select("catalog", F.lit(dialect).alias("dialect"), "kind", "entity_id", "attrs"), f"preview-{dialect}")


def import_preview(spark: SparkSession, base: str) -> DataFrame:
    """What the import of each catalog would create, change or delete; nothing is published."""
    return CH.import_preview(imported_entities(spark, base, "v1").unionByName(imported_entities(spark, base, "v2")), _ents(spark, base))


def merge_edits(spark: SparkSession, base: str) -> DataFrame:
    """Documents with both the edits made by hand and those made in workbooks since the last snapshot."""
    return CH.merge_edits(T.read_table(spark, base, "entity_snapshots"), _ents(spark, base), imported_entities(spark, base, "v2"), R.V2_IMPORTED_ATTRIBUTES)


def outage_impact(spark: SparkSession, base: str) -> DataFrame:
    """Services lost or degraded with each data centre, zone and region."""
    rows, v2 = _canon(spark, base), ("v2",)
    return IM.outage_impact(I.import_datacenters(rows, v2), I.import_zones(rows, v2), I.import_regions(rows, v2), I.import_tech_services(rows, v2))


def where_used(spark: SparkSession, base: str) -> DataFrame:
    """Everything that refers to an entity, before its ID is renamed or deleted."""
    return IM.where_used(_ents(spark, base))


def dialect_switch_losses(spark: SparkSession, base: str) -> DataFrame:
    """Entities and attributes that would not arrive if each catalog moved to the other dialect."""
    return J.dialect_switch_losses(T.read_table(spark, base, "catalog_entities"))
