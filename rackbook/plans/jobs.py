"""End-to-end conversion jobs: import, export and the round-trip audit.

Each job is one lazily built DataFrame plan per output (entities, findings, counts),
assembled from the operators; nothing is collected to the driver.  Publishing the
results as files is left to :mod:`rackbook.sources.sinks`.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackbook import registry as R
from rackbook.functions import attrs as A
from rackbook.operators import changes as CH
from rackbook.operators import exporters as X
from rackbook.operators import importers as I
from rackbook.operators import quality as Q
from rackbook.operators import reconcile as REC
from rackbook.operators.sheets import canonical_rows
from rackbook.session import stored
from rackbook.sources import sinks
from rackbook.sources.storage import filesystem


@dataclass
class ImportResult:
    entities: DataFrame        # catalog, kind, file, entity_id, attrs, ord
    manifest: DataFrame        # catalog, dialect, files
    findings: DataFrame        # findings report
    reconciliation: DataFrame  # catalog, kind, source_n, dest_n, status
    admission: DataFrame       # request_id, path, admitted, reason
    rejects: DataFrame         # unreadable inputs
    status: DataFrame          # catalog, ok, reason
    documents: DataFrame | None = None  # summary of the published documents


def admitted_rows(rows: DataFrame, headers: DataFrame, files: DataFrame, requests: DataFrame,
                  dialect: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Canonical rows of the workbooks admitted by each catalog's effective import run.

    Rows are ordered by the target's position in the run, then sheet and row.
    Returns (rows, admission, runs).
    """
    runs = Q.effective_runs(requests).filter((F.col("action") == "import") & (F.col("profile") == dialect))
    structure = Q.validate_structure(headers, files).filter(F.col("dialect") == dialect)
    admission = Q.admit_workbooks(runs, files, structure)
    ok = (admission.filter(F.col("admitted"))
          .groupBy("catalog", "file_id").agg(F.min("target_pos").alias("target_pos")))
    picked = rows.join(ok, ["catalog", "file_id"]).withColumn("file_ord", F.col("target_pos")).drop("target_pos")
    return canonical_rows(picked, headers), admission, runs


# ---------------------------------------------------------------------------
# Entity attributes as written to the documents
# ---------------------------------------------------------------------------

def _always(*names: str) -> list[tuple[str, Column, None]]:
    return [(n, F.col(n), None) for n in names]


def _when_set(name: str, col: str | None = None) -> tuple[str, Column, Column]:
    c = F.col(col or name)
    return (name, c, c.isNotNull())


def _entities(df: DataFrame, kind: str | Column, dialect: str, fields: list, id_col: str = "id",
              file: Column | None = None) -> DataFrame:
    kind_col = F.lit(kind) if isinstance(kind, str) else kind
    if file is None:
        names = R.DOCUMENT_NAMES[dialect]
        file = F.lit(names.get(kind, f"{kind}.yaml")) if isinstance(kind, str) else F.concat(kind_col, F.lit(".yaml"))
    return df.select("catalog", kind_col.alias("kind"), file.alias("file"), F.col(id_col).alias("entity_id"),
                     A.json_object(fields).alias("attrs"), F.col("first_ord").alias("ord"))


def import_entities(rows: DataFrame, dialect: str) -> DataFrame:
    """All entities one dialect's import writes, one row per entity and document."""
    d = (dialect,)
    regions = I.import_regions(rows, d)
    zones = I.import_zones(rows, d)
    dcs = I.import_datacenters(rows, d)
    offices = I.import_offices(rows, d)
    segs = I.import_segments(rows, d).withColumn("sber", F.struct("location", "zone"))
    nets = I.import_networks(rows, d)
    kb = I.import_kb_services(rows, d)
    tech = I.import_tech_services(rows, d)
    parts = [
        _entities(regions, "dc_region", dialect, _always("description", "external_id", "title")),
        _entities(zones, "dc_az", dialect, _always("description", "external_id", "region", "title", "vendor")),
        _entities(dcs, "dc", dialect, _always("address", "availabilityzone", "description", "external_id",
                                              "ownership", "rack_qty", "tier", "title", "type", "vendor")),
        _entities(offices, "office", dialect, _always("address", "description", "external_id", "region", "title")),
        _entities(segs, "network_segment", dialect, _always("title", "description", "sber")),
        _entities(kb, "kb", dialect, _always("title", "description", "status", "technology", "software_name", "tag",
                                             "network_connection")),
    ]
    lan = F.col("type") == "LAN"
    net_fields = _always("title", "description", "type", "location", "segment") + [
        ("vlan", F.col("vlan"), lan & F.col("vlan").isNotNull()),
        ("ipnetwork", F.col("ipnetwork"), lan), ("lan_type", F.col("lan_type"), lan),
        ("wan_ip", F.col("wan_ip"), F.col("type") == "WAN"),
        _when_set("provider"), _when_set("VRF", "vrf")]
    shards = I.partition_networks(nets).select("catalog", "id", "file")
    parts.append(_entities(nets.join(shards, ["catalog", "id"]), "network", dialect, net_fields,
                           file=F.col("file")))
    dev_fields = _always("title", "realization_type", "type", "network_connection", "segment") + [
        _when_set("model"), _when_set("purpose"), _when_set("address"), _when_set("description")] + \
        _always("location")
    if dialect == "v1":
        comps = I.import_components(rows)
        devices = I.overlay_devices(I.import_devices(rows, d), comps)
        others = comps.filter(F.col("kind") != "components.network")
        parts.append(_entities(others, F.col("kind"), dialect,
                               _always("title", "description", "type", "network_connection", "segment", "location"),
                               id_col="entity_id"))
    else:
        devices = I.import_devices(rows, d)
    parts.append(_entities(devices, "components.network", dialect, dev_fields, id_col="entity_id"))
    kind = F.col("kind")
    empty = F.array().cast("array<string>")
    tech = (tech.withColumn("availabilityzone", empty)
            .withColumn("role", F.array(F.lit("Monitoring")))
            .withColumn("monitored_services", empty)
            .withColumn("path", F.lit("/"))
            .withColumn("backed_up_services", empty))
    tech_fields = _always("title", "description", "location", "network_connection", "availabilityzone") + [
        ("service_type", F.col("service_type"), kind.isin("compute_service", "cluster")),
        ("reservation_type", F.col("reservation_type"), kind == "cluster"),
        ("role", F.col("role"), kind == "monitoring"), ("ha", F.col("ha"), kind == "monitoring"),
        ("monitored_services", F.col("monitored_services"), kind == "monitoring"),
        ("path", F.col("path"), kind == "backup"),
        ("backed_up_services", F.col("backed_up_services"), kind == "backup")]
    parts.append(_entities(tech, kind, dialect, tech_fields))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Published documents never carry private keys; an entity whose ID is private is not written.
    return out.filter(~F.col("entity_id").startswith("_"))


def import_manifest(entities: DataFrame, dialect: str) -> DataFrame:
    """Per catalog, the sorted names of the documents written (manifest excluded)."""
    files = entities.select("catalog", "file").distinct()
    if dialect == "v1":
        files = files.filter(F.col("file") != R.MANIFEST_NAME["v1"])
    else:
        files = files.filter(~F.col("file").startswith("_"))
    return files.groupBy("catalog").agg(F.array_sort(F.collect_list("file")).alias("files")) \
        .select("catalog", F.lit(dialect).alias("dialect"), "files")


def import_catalog(rows: DataFrame, headers: DataFrame, files: DataFrame, requests: DataFrame,
                   entities_tbl: DataFrame | None, dialect: str, written: DataFrame | None = None) -> ImportResult:
    """Workbooks -> one dialect's entity documents, findings and count reconciliation.

    With ``written`` the rows are already the canonical rows of the admitted workbooks and
    their entities are stored in that table (as :func:`run_import` does).
    """
    if written is not None:
        runs = Q.effective_runs(requests).filter((F.col("action") == "import") & (F.col("profile") == dialect))
        admission = Q.admit_workbooks(runs, files, Q.validate_structure(headers, files)
                                      .filter(F.col("dialect") == dialect))
    else:
        rows, admission, runs = admitted_rows(rows, headers, files, requests, dialect)
    picked_rows = rows
    ents = import_entities(picked_rows, dialect) if written is None else written
    dup = Q.duplicate_ids(Q.registrations(picked_rows, (dialect,)))
    warn = Q.dangling_network_refs(picked_rows, (dialect,))
    findings = Q.findings_report(dup, warn)
    source = REC.count_source_rows(picked_rows, (dialect,)).drop("dialect")
    dest = ents.groupBy("catalog", "kind").agg(F.count(F.lit(1)).alias("n"))
    recon = REC.reconcile_counts(source, dest)
    filled = ents.select("catalog").distinct().withColumn("_w", F.lit(True))
    status = (runs.select("catalog").distinct().join(filled, "catalog", "left")
              .select("catalog", F.coalesce("_w", F.lit(False)).alias("ok"),
                      F.when(F.col("_w").isNull(), F.lit("no admitted file or no entity")).alias("reason")))
    from rackbook.sources.tables import ingest_rejects
    rejects = ingest_rejects(files, entities_tbl) if entities_tbl is not None else \
        files.filter(~F.col("readable")).select("catalog", F.col("path").alias("file"),
                                                F.lit("workbook").alias("source"), F.col("error").alias("reason"))
    return ImportResult(ents, import_manifest(ents, dialect), findings, recon, admission, rejects, status)


def stage_rows(rows: DataFrame, work: str) -> DataFrame:
    """Write canonical rows once, partitioned by canonical sheet, and read them back.

    Every entity builder, check and count reads one or two sheets, so each of them
    scans only its sheet's partition instead of recleaning the whole input; the write
    also cuts the lineage, so a lost executor recomputes from this table.
    """
    rows.write.mode("overwrite").partitionBy("sheet").parquet(f"{work}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{work}/rows")


def import_runs(requests: DataFrame, dialect: str) -> DataFrame:
    """(catalog, run_id): the import each catalog asks for.

    A restart repeats a request, so it has the run ID of the request it repeats; a new
    request has a new one.
    """
    wanted = (F.col("action") == "import") & (F.col("profile") == dialect)
    asked = (requests.filter(wanted).groupBy("catalog")
             .agg(F.max(F.when(F.col("attempt") == 1, F.col("requested_at"))).alias("asked_at")))
    content = F.to_json(F.struct("catalog", "profile", "force", "accept_warnings", "targets", "asked_at"))
    return (Q.effective_runs(requests).filter(wanted).join(asked, "catalog")
            .select("catalog", F.substring(F.sha2(content, 256), 1, 16).alias("run_id")))


class Journal:
    """Tables of an output folder that grow with each attempt, and the catalogs that each attempt finished.

    An attempt writes its tables first and its finished catalogs last.  What a stopped
    attempt has written is therefore never read, and a restart only does what is left.
    """

    def __init__(self, spark, root: str) -> None:
        self.spark, self.root, self.attempt = spark, root, f"a{uuid.uuid4().hex[:12]}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}/attempt={self.attempt}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def finished(self) -> DataFrame:
        """(catalog, run_id, attempt) of all finished imports."""
        fs, path = filesystem(f"{self.root}/finished")
        if fs.get_file_info(path).type == FileType.NotFound:
            return self.spark.createDataFrame([], "catalog string, run_id string, attempt string")
        return self.spark.read.parquet(f"{self.root}/finished")

    def read(self, name: str, runs: DataFrame) -> DataFrame:
        """Rows of table ``name`` that the finished attempts at ``runs`` have written."""
        of_runs = self.finished().join(runs, ["catalog", "run_id"], "left_semi")
        return self.spark.read.parquet(f"{self.root}/{name}").join(of_runs, ["catalog", "attempt"], "left_semi").drop("attempt")


def run_import(rows: DataFrame, headers: DataFrame, files: DataFrame, requests: DataFrame,
               entities_tbl: DataFrame | None, dialect: str, out_root: str, work: str) -> ImportResult:
    """Run one dialect's import end to end and publish its outputs.

    Admitted rows are staged once (:func:`stage_rows`); the entities are written as a
    table and the documents, manifests, findings, reconciliation and admission decisions
    are published under ``out_root``.  Each catalog's ``CURRENT`` marker moves to the new
    run only after all its documents are written, so a catalog whose run fails, or that has
    no admitted file, keeps its previous output.

    A stopped import can be started again with the same ``out_root``: catalogs whose
    request is finished are left alone, the others write the same documents again.  The
    returned result reads the written tables and covers both.
    """
    journal = Journal(rows.sparkSession, f"{out_root.rstrip('/')}/_tables/{dialect}")
    runs = stored(import_runs(requests, dialect), "import-runs")
    pending = runs.join(journal.finished(), ["catalog", "run_id"], "left_anti")
    requests = requests.join(pending, "catalog", "left_semi")
    picked, admission, _ = admitted_rows(rows, headers, files, requests, dialect)
    staged = stage_rows(picked, work)
    ents = journal.write("entities", import_entities(staged, dialect).join(runs, "catalog"))
    manifest = import_manifest(ents, dialect).join(runs, "catalog")
    documents = sinks.write_catalog(ents, out_root, dialect, manifest, F.col("run_id"))
    res = import_catalog(staged, headers, files, requests, entities_tbl, dialect, written=ents)
    outputs = {"findings": res.findings, "reconciliation": res.reconciliation, "status": res.status, "documents": documents,
               "admission": admission}
    for name, df in outputs.items():
        journal.write(name, df)
    rejects = journal.write("rejects", res.rejects)
    journal.write("finished", stored(pending, "finished-imports"))
    back = {name: journal.read(name, runs) for name in ("entities", *outputs)}
    return ImportResult(back["entities"].drop("run_id"), import_manifest(back["entities"], dialect), back["findings"],
                        back["reconciliation"], back["admission"], rejects, back["status"], back["documents"])


# ---------------------------------------------------------------------------
# Export
# ---------------------------------------------------------------------------

@dataclass
class ExportResult:
    rows: DataFrame            # catalog, workbook, sheet, row_key, values, ord
    reconciliation: DataFrame  # catalog, kind, source_n, dest_n, status
    rejects: DataFrame         # documents that could not be read
    workbooks: DataFrame | None = None  # summary of the published workbooks


def export_tagged(entities: DataFrame, profile: str) -> DataFrame:
    """Entities of one export profile, tagged and, for v1 and v2_basic, with shards merged."""
    tagged = X.tag_kinds(X.with_variant(entities.filter(F.col("entity_id").isNotNull())), profile)
    merged_kinds = {"v1": ("network",), "v2_basic": ("network", "components.network")}.get(profile)
    if not merged_kinds:
        return tagged
    merged = X.merge_shards(tagged, merged_kinds).drop("first_ord", "n_copies")
    rest = tagged.filter(~F.col("kind").isin(*merged_kinds))
    return rest.unionByName(merged.select(*rest.columns))


def export_catalog(entities: DataFrame, requests: DataFrame, profile: str) -> ExportResult:
    """Entities -> the rows of each requested workbook of the profile's effective runs.

    Each target gets the sheets its name routes to; a workbook whose sheets are all
    empty gets the placeholder sheet.  The rendered rows join the routes on
    (catalog, sheet); the routes side is one small row per target and sheet.
    """
    from rackbook.sources.tables import once
    ents = once(entities, "entity_row_id")
    runs = X.export_runs(Q.effective_runs(requests), profile)
    routes = X.route_sheets(runs)
    tagged = export_tagged(ents, profile)
    rendered = X.sheet_rows(tagged, profile)
    rows = (routes.join(rendered, ["catalog", "sheet"])
            .select("catalog", F.col("target").alias("workbook"), "sheet",
                    F.try_element_at("values", F.lit(1)).alias("row_key"), "values", "ord"))
    targets = Q.run_targets(runs).select("catalog", F.col("path").alias("workbook")).distinct()
    filled = rows.select("catalog", "workbook").distinct()
    empty = (targets.join(filled, ["catalog", "workbook"], "left_anti")
             .select("catalog", "workbook", F.lit(R.EMPTY_SHEET).alias("sheet"), F.lit(R.EMPTY_VALUE).alias("row_key"),
                     F.array(F.lit(R.EMPTY_VALUE)).alias("values"),
                     F.lit(None).cast(rendered.schema["ord"].dataType).alias("ord")))
    out = rows.unionByName(empty)
    source = (tagged.filter(F.col("entity_id").isNotNull()).groupBy("catalog", "kind")
              .agg(F.count(F.lit(1)).alias("n")))
    exported = REC.count_exported_rows(out.withColumn("profile", F.lit(profile))).drop("profile")
    recon = REC.reconcile_counts(source.join(runs.select("catalog").distinct(), "catalog", "left_semi"), exported)
    from rackbook.sources.tables import ingest_rejects
    rejects = ingest_rejects(ents.sparkSession.createDataFrame(
        [], "catalog string, path string, readable boolean, error string"), ents)
    return ExportResult(out, recon, rejects)


def run_export(entities: DataFrame, requests: DataFrame, profile: str, out_root: str, work: str,
               run_id: str | None = None) -> ExportResult:
    """Run one export profile end to end and publish its workbooks and reports.

    The rendered rows are written once as a table; the workbooks are written from it
    (each catalog's ``CURRENT`` marker moves only after all its workbooks exist), and
    the reconciliation and rejects are published under ``out_root``.  The returned
    result reads the written tables.
    """
    spark = entities.sparkSession
    run_id = run_id or uuid.uuid4().hex[:12]
    res = export_catalog(entities, requests, profile)
    res.rows.write.mode("overwrite").parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    workbooks = sinks.write_workbooks(rows, out_root, run_id)
    reports = f"{out_root.rstrip('/')}/_reports/{run_id}"
    res.reconciliation.write.mode("overwrite").parquet(f"{reports}/reconciliation")
    res.rejects.write.mode("overwrite").parquet(f"{reports}/rejects")
    return ExportResult(rows, spark.read.parquet(f"{reports}/reconciliation"),
                        spark.read.parquet(f"{reports}/rejects"), workbooks)


# ---------------------------------------------------------------------------
# Round trip
# ---------------------------------------------------------------------------

def rendered_as_sheet_rows(rendered: DataFrame) -> DataFrame:
    """Rendered sheet rows in the staged ``sheet_rows`` layout, one workbook per catalog.

    Cells are keyed by the sheet's export headers; the row ID is the entity row ID.
    """
    headers = F.create_map(*[x for s, h in R.EXPORT_SHEETS.items() for x in (F.lit(s), F.array(*map(F.lit, h)))])
    order = F.create_map(*[x for s, i in R.EXPORT_SHEET_ORDER.items() for x in (F.lit(s), F.lit(i))])
    return rendered.select(
        F.col("entity_row_id").alias("row_id"), F.lit(0).cast("bigint").alias("file_id"), "catalog",
        F.concat(F.col("catalog"), F.lit("/roundtrip.xlsx")).alias("file"), F.lit(0).alias("file_ord"), "sheet",
        F.try_element_at(order, F.col("sheet")).alias("sheet_ord"),
        (F.col("ord.file_ord").cast("bigint") * (1 << 42) + F.col("ord.ns_ord").cast("bigint") * (1 << 32)
         + F.col("ord.entity_ord")).alias("row_ord"),
        F.map_from_arrays(F.try_element_at(headers, F.col("sheet")), F.col("values")).alias("cells"))


def imported_as_entities(ents: DataFrame, dialect: str) -> DataFrame:
    """Imported entities in the staged ``catalog_entities`` layout."""
    ns_map = {k.name: (R.V1_PREFIX + k.v1_suffix if dialect == "v1" else R.V2_PREFIX + k.v2_suffix) for k in R.KINDS}
    return ents.select(
        F.xxhash64("catalog", "file", "kind", "entity_id").alias("entity_row_id"), "catalog", "file",
        F.lit(0).alias("file_ord"), F.try_element_at(C_map(ns_map), F.col("kind")).alias("namespace"),
        F.lit(0).alias("ns_ord"), "entity_id", F.xxhash64("entity_id").alias("entity_ord"), "attrs")


def C_map(d: dict) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def roundtrip_audit(entities: DataFrame, export_profile: str = "v2_full", import_dialect: str = "v2") -> DataFrame:
    """Export, re-import and re-export each catalog; report the sheet rows that differ.

    One row per (catalog, sheet, values) whose count differs between the first export
    and the re-export: ``side`` says which export holds the surplus and ``count`` by
    how much.  Rows lost on import (kinds and fields the import does not read) show
    up as surplus of the first export.
    """
    from rackbook.sources.tables import once
    source = stored(once(entities, "entity_row_id"), "audit-source")
    first = stored(X.sheet_rows(export_tagged(source, export_profile), export_profile), "audit-export")
    rows = stored(canonical_rows(rendered_as_sheet_rows(first)), "audit-rows")
    reimported = stored(import_entities(rows, import_dialect), "audit-import")
    second_in = imported_as_entities(reimported, import_dialect)
    second = X.sheet_rows(export_tagged(second_in, export_profile), export_profile)
    a = first.select("catalog", "sheet", "values", F.lit(1).alias("l"), F.lit(0).alias("r"))
    b = second.select("catalog", "sheet", "values", F.lit(0).alias("l"), F.lit(1).alias("r"))
    counted = a.unionByName(b).groupBy("catalog", "sheet", "values").agg(F.sum("l").alias("nl"), F.sum("r").alias("nr"))
    return (counted.filter(F.col("nl") != F.col("nr"))
            .select("catalog", "sheet",
                    F.when(F.col("nl") > F.col("nr"), F.lit("export")).otherwise(F.lit("reexport")).alias("side"),
                    "values", F.abs(F.col("nl") - F.col("nr")).cast("bigint").alias("count")))


def dialect_switch_losses(entities: DataFrame) -> DataFrame:
    """What each catalog would lose by moving to the other dialect through workbooks.

    Every entity is written to sheets by the full exporter of its own dialect and read back
    by the importer of the other.  Per entity, ``new_kind`` says as what it arrives (null:
    not at all), and ``altered`` names the attributes that then lack their value.  Of copies
    in several documents the last one travels.
    """
    namespace = F.col("namespace")
    v1 = namespace.isin([R.V1_PREFIX + k.v1_suffix for k in R.KINDS])
    position = F.struct("file_ord", "file", "ns_ord", "entity_ord", "entity_row_id")
    key = ["catalog", "direction", "kind", "entity_id"]
    source = stored(entities.filter("entity_id IS NOT NULL").withColumns({
        "direction": F.when(v1, "v1_to_v2").otherwise("v2_to_v1"), "kind": REC.kind_from_namespace(namespace)})
        .filter("kind IS NOT NULL").groupBy(*key).agg(F.max_by(F.struct("namespace", "attrs", position.alias("p")), position).alias("e"))
        .select(*key, "e.namespace", "e.attrs", "e.p.*"), "switch-source")
    arrived = []
    for direction, profile, dialect in (("v1_to_v2", "v1", "v2"), ("v2_to_v1", "v2_full", "v1")):
        leaving = source.filter(F.col("direction") == direction).drop("direction", "kind")
        sheets = stored(X.sheet_rows(export_tagged(leaving, profile), profile), f"switch-{direction}")
        rows = stored(canonical_rows(rendered_as_sheet_rows(sheets)), f"switch-rows-{direction}")
        arrived.append(import_entities(rows, dialect).select("catalog", F.lit(direction).alias("direction"), "kind", "entity_id", "attrs"))
    # A network arrives once for each of its documents, with the same attributes.
    arrived = stored(arrived[0].unionByName(arrived[1]).groupBy(*key).agg(F.first("attrs").alias("new_attrs")), "switch-arrived")
    services = (arrived.filter(F.col("kind").isin(*R.TECH_SERVICE_KINDS)).groupBy("catalog", "direction", "entity_id")
                .agg(F.min("kind").alias("service_kind"), F.min_by("new_attrs", "kind").alias("service_attrs")))
    is_service, same = F.col("kind").isin(*R.TECH_SERVICE_KINDS), F.col("new_attrs").isNotNull()
    both = (source.join(arrived, key, "left").join(services, ["catalog", "direction", "entity_id"], "left")
            .withColumn("new_kind", F.when(same, F.col("kind")).when(is_service, F.col("service_kind")))
            .withColumns({"old": CH.attribute_texts("attrs", ordered=False),
                          "new": CH.attribute_texts(F.when(same, F.col("new_attrs")).otherwise(F.col("service_attrs")), ordered=False)}))
    lacking = F.array_sort(F.filter(F.map_keys("old"), lambda k: ~F.try_element_at("old", k).eqNullSafe(F.try_element_at("new", k))))
    return both.select(*key, "new_kind", F.when(F.col("new_kind").isNotNull(), lacking).otherwise(F.array().cast("array<string>")).alias("altered"))
