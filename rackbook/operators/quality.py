"""Import quality: structure checks, admission, duplicate IDs and network references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackbook import registry as R
from rackbook.functions import cleanse as C
from rackbook.operators import importers as I
from rackbook.operators.sheets import cell, field, non_blank, require_id, resolve_sheets


# ---------------------------------------------------------------------------
# Runs
# ---------------------------------------------------------------------------

def effective_runs(requests: DataFrame) -> DataFrame:
    """The request each (catalog, action, profile) stands for.

    A restart repeats a request; the chosen one has the highest attempt, then the
    latest request time, then the highest request ID.
    """
    rank = F.struct("attempt", "requested_at", "request_id")
    keys = ["catalog", "action", "profile"]
    g = (requests.groupBy(*keys)
         .agg(F.max_by(F.struct("request_id", "force", "accept_warnings", "targets"), rank).alias("w"),
              F.count(F.lit(1)).alias("n_requests")))
    return g.select(*keys, "w.request_id", "w.force", "w.accept_warnings", "w.targets", "n_requests")


def run_targets(runs: DataFrame) -> DataFrame:
    """One row per run and target, with the target's position in the request."""
    return runs.select("request_id", "catalog", "action", "profile", "force", "accept_warnings",
                       F.posexplode("targets").alias("target_pos", "path"))


# ---------------------------------------------------------------------------
# Structure
# ---------------------------------------------------------------------------

def _contract_table(spark: SparkSession) -> DataFrame:
    rows = []
    for dialect, sheets in R.DIALECT_SHEETS.items():
        for s in sheets:
            mandatory, optional = R.SHEET_CONTRACT[s]
            rows.append((dialect, s, mandatory, optional))
    return spark.createDataFrame(rows, "dialect string, canonical string, mandatory array<string>, "
                                       "optional array<string>")


def validate_structure(headers: DataFrame, files: DataFrame) -> DataFrame:
    """Per readable workbook and dialect: each used sheet's status, or one CRITICAL row
    when the workbook has no recognised sheet.

    ``missing`` lists the absent headers of the worse level, sorted.  The header
    contract is a fixed 19-row table, broadcast to every task.
    """
    spark = headers.sparkSession
    contract = F.broadcast(_contract_table(spark))
    readable = files.filter(F.col("readable")).select("file_id")
    used = (resolve_sheets(headers).filter(F.col("used"))
            .join(readable, "file_id", "left_semi"))
    checked = (used.join(contract, "canonical")
               .select("file_id", "dialect", F.col("sheet"),
                       F.array_sort(F.array_except("mandatory", "headers")).alias("miss_m"),
                       F.array_sort(F.array_except("optional", "headers")).alias("miss_o")))
    status = (F.when(F.size("miss_m") > 0, F.lit("CRITICAL"))
              .when(F.size("miss_o") > 0, F.lit("WARN")).otherwise(F.lit("OK")))
    sheets = checked.select("file_id", "dialect", "sheet", status.alias("status"),
                            F.when(F.size("miss_m") > 0, F.col("miss_m"))
                            .when(F.size("miss_o") > 0, F.col("miss_o"))
                            .otherwise(F.array().cast("array<string>")).alias("missing"))
    dialects = F.array(*[F.lit(d) for d in R.DIALECT_SHEETS])
    none = (files.filter(F.col("readable")).select("file_id", F.explode(dialects).alias("dialect"))
            .join(checked.select("file_id", "dialect").distinct(), ["file_id", "dialect"], "left_anti")
            .select("file_id", "dialect", C.null_str().alias("sheet"), F.lit("CRITICAL").alias("status"),
                    F.array().cast("array<string>").alias("missing")))
    return sheets.unionByName(none)


def admit_workbooks(runs: DataFrame, files: DataFrame, structure: DataFrame) -> DataFrame:
    """For each import run and target: admitted or not, and why.

    Unreadable or absent files are always rejected; a CRITICAL finding rejects unless
    forced; a WARN finding needs force or accepted warnings.
    """
    targets = run_targets(runs.filter(F.col("action") == "import")) \
        .withColumn("dialect", F.col("profile"))
    worst = (structure.groupBy("file_id", "dialect")
             .agg(F.bool_or(F.col("status") == "CRITICAL").alias("critical"),
                  F.bool_or(F.col("status") == "WARN").alias("warn")))
    f = files.select("catalog", F.col("path"), "file_id", "readable")
    j = (targets.join(f, ["catalog", "path"], "left")
         .join(worst, ["file_id", "dialect"], "left"))
    reason = (F.when(F.col("readable").isNull() | ~F.col("readable"), F.lit("unreadable"))
              .when(F.coalesce("critical", F.lit(False)) & ~F.col("force"), F.lit("critical"))
              .when(F.coalesce("warn", F.lit(False)) & ~F.col("force") & ~F.col("accept_warnings"),
                    F.lit("warnings")))
    return j.select("request_id", "catalog", "dialect", "path", "target_pos", "file_id",
                    reason.isNull().alias("admitted"), reason.alias("reason"))


# ---------------------------------------------------------------------------
# Duplicate IDs
# ---------------------------------------------------------------------------

#: Headers that :func:`registrations` reads: IDs, and what tells the kind of a component or service.
REGISTRATION_HEADERS = (*R.ID_HEADERS, "Класс", "Тип сервиса", "Тип резервирования")
_NON_SERVICE_SHEETS = ("Регионы", "AZ", "DC", "Офисы", "Сегменты", "Сети", "Сетевые устройства", "Сервисы КБ")


def registrations(rows: DataFrame, dialects=I.DIALECTS) -> DataFrame:
    """Every ID registration of a conversion, with its position.

    v1 registers every converted row (and the imported component classes); v2 only
    the first row per sheet and ID; services register once per kind and ID at their
    first row.  Device IDs are taken before fan-out.
    """
    base = require_id(rows.filter(F.col("sheet").isin(*_NON_SERVICE_SHEETS)))
    parts = []
    if "v1" in dialects:
        comps = (require_id(rows.filter(F.col("sheet") == "Компоненты"))
                 .filter(I.ct("Класс").isin(*R.IMPORTED_COMPONENT_CLASSES)))
        parts.append(base.unionByName(comps).select("catalog", F.lit("v1").alias("dialect"), "id", "row_id",
                                                    "sheet", "ord"))
    if "v2" in dialects:
        firsts = (base.groupBy("catalog", "sheet", "id")
                  .agg(F.min_by(F.struct("row_id", "ord"), "ord").alias("f"))
                  .select("catalog", F.lit("v2").alias("dialect"), "id", F.col("f.row_id").alias("row_id"),
                          "sheet", F.col("f.ord").alias("ord")))
        parts.append(firsts)
    services = (I.merge_partial_services(I.service_rows(rows, dialects))
                .select("catalog", "dialect", "id", F.col("first_row_id").alias("row_id"),
                        F.lit("Тех. сервисы").alias("sheet"), F.col("first_ord").alias("ord")))
    parts.append(services)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_ids(regs: DataFrame) -> DataFrame:
    """One finding per registration of an ID after its first, naming both sheets.

    The first registration per (catalog, dialect, id) is found by a grouped ``min_by``
    (pre-aggregated map-side) and joined back; skewed keys are split by adaptive
    execution's skew-join handling.
    """
    keys = ["catalog", "dialect", "id"]
    first = (regs.groupBy(*keys).agg(F.min_by(F.struct("row_id", "sheet"), "ord").alias("f"),
                                     F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") > 1)
             .select(*keys, F.col("f.row_id").alias("first_row_id"), F.col("f.sheet").alias("first_sheet")))
    return (regs.join(first, keys)
            .filter(F.col("row_id") != F.col("first_row_id"))
            .select(*keys, "row_id", "sheet", "first_sheet", "ord"))


# ---------------------------------------------------------------------------
# Network references
# ---------------------------------------------------------------------------

#: Headers that :func:`dangling_network_refs` reads.
NETWORK_REF_HEADERS = (*R.ID_HEADERS, "Класс", "Сети", "Подключенные сети", *R.HEADER_ALTERNATIVES["device_networks"],
                       *R.HEADER_ALTERNATIVES["service_networks"])


def network_owners(rows: DataFrame, dialects=I.DIALECTS) -> DataFrame:
    """Rows that refer to networks, with their ID (before fan-out or merge) and list."""
    parts = []
    dev = require_id(rows.filter(F.col("sheet") == "Сетевые устройства")) \
        .withColumn("nets", C.split_ids(field("device_networks")))
    kb = require_id(rows.filter(F.col("sheet") == "Сервисы КБ")) \
        .withColumn("nets", C.split_ids(cell("Подключенные сети")))
    svc = require_id(rows.filter(F.col("sheet") == "Тех. сервисы")) \
        .withColumn("nets", C.split_ids(field("service_networks")))
    cols = ["catalog", "id", "row_id", "ord", "nets"]
    if "v1" in dialects:
        comp = (require_id(rows.filter(F.col("sheet") == "Компоненты"))
                .filter(I.ct("Класс").isin(*R.IMPORTED_COMPONENT_CLASSES))
                .withColumn("nets", C.split_ids(cell("Сети"))))
        v1 = dev.select(*cols).unionByName(kb.select(*cols)).unionByName(comp.select(*cols)) \
            .unionByName(svc.select(*cols))
        parts.append(v1.withColumn("dialect", F.lit("v1")))
    if "v2" in dialects:
        def firsts(df):
            return (df.select(*cols).groupBy("catalog", "id")
                    .agg(F.min_by(F.struct("row_id", "ord", "nets"), "ord").alias("f"))
                    .select("catalog", "id", "f.row_id", "f.ord", "f.nets"))
        v2 = firsts(dev).unionByName(firsts(kb)).unionByName(svc.select(*cols))
        parts.append(v2.withColumn("dialect", F.lit("v2")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def known_networks(rows: DataFrame) -> DataFrame:
    return require_id(rows.filter(F.col("sheet") == "Сети")).select("catalog", F.col("id").alias("network_id")) \
        .distinct()


def dangling_network_refs(rows: DataFrame, dialects=I.DIALECTS) -> DataFrame:
    """One warning per network reference that names no network of the catalog."""
    refs = network_owners(rows, dialects).select(
        "catalog", "dialect", F.col("id").alias("owner_id"), "row_id", "ord",
        F.posexplode("nets").alias("pos", "network_id"))
    return refs.join(known_networks(rows), ["catalog", "network_id"], "left_anti")


def findings_report(errors: DataFrame, warnings: DataFrame, limit: int = 10) -> DataFrame:
    """All errors, the first ``limit`` warnings per (catalog, dialect), and a count of the rest.

    The first warnings are picked with ``row_number`` over a window per catalog and
    dialect; the window is planned with a group limit, so each task keeps at most
    ``limit`` rows per group before the shuffle.
    """
    from pyspark.sql.window import Window
    keys = ["catalog", "dialect"]
    e = errors.select(*keys, F.lit("ERROR").alias("severity"), F.lit("duplicate_id").alias("rule"), "row_id",
                      F.concat(F.lit("Duplicate ID '"), F.col("id"), F.lit("' in "), F.col("sheet"),
                               F.lit("; first seen in "), F.col("first_sheet")).alias("detail"),
                      F.lit(None).cast("bigint").alias("n"))
    order = F.struct("ord", "pos")
    w = Window.partitionBy(*keys).orderBy(order)
    ranked = warnings.withColumn("_rn", F.row_number().over(w))
    top = ranked.filter(F.col("_rn") <= limit).select(
        *keys, F.lit("WARN").alias("severity"), F.lit("unknown_network").alias("rule"), "row_id",
        F.concat(F.lit("Object '"), F.col("owner_id"), F.lit("' references unknown network '"),
                 F.col("network_id"), F.lit("'")).alias("detail"),
        F.lit(None).cast("bigint").alias("n"))
    rest = (warnings.groupBy(*keys).agg(F.count(F.lit(1)).alias("_total"))
            .filter(F.col("_total") > limit)
            .select(*keys, F.lit("INFO").alias("severity"), F.lit("more_warnings").alias("rule"),
                    F.lit(None).cast("bigint").alias("row_id"),
                    F.concat(F.lit("... and "), (F.col("_total") - limit).cast("string"),
                             F.lit(" more warnings")).alias("detail"),
                    (F.col("_total") - limit).alias("n")))
    return e.unionByName(top).unionByName(rest)


def counted_rows(rows: DataFrame) -> DataFrame:
    """Non-blank canonical rows (used by source counts)."""
    return non_blank(rows)
