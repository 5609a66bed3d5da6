"""Counts on both sides of a conversion, their reconciliation, and dataset diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackbook import registry as R
from rackbook.functions import attrs as A
from rackbook.functions import cleanse as C
from rackbook.operators import importers as I
from rackbook.operators.sheets import non_blank, with_ids


def count_source_rows(rows: DataFrame, dialects=I.DIALECTS) -> DataFrame:
    """Expected entities per (catalog, dialect, kind) on the workbook side.

    Non-service sheets count their non-blank rows (duplicates and rows without an ID
    included); v1 also counts the imported component classes.  Services are counted
    by kind: v1 counts distinct IDs, v2 counts rows with an ID.
    """
    nb = non_blank(rows)
    kind_of_sheet = C.literal_map(R.SHEET_KIND)
    plain = nb.filter(F.col("sheet").isin(*R.SHEET_KIND)).select(
        "catalog", F.try_element_at(kind_of_sheet, F.col("sheet")).alias("kind"))
    parts = []
    for d in dialects:
        p = plain.withColumn("dialect", F.lit(d)).groupBy("catalog", "dialect", "kind").agg(
            F.count(F.lit(1)).alias("n"))
        parts.append(p)
    if "v1" in dialects:
        comp_kind = F.try_element_at(C.literal_map(R.IMPORTED_COMPONENT_CLASSES), I.ct("Класс"))
        comps = (nb.filter(F.col("sheet") == "Компоненты").select("catalog", comp_kind.alias("kind"))
                 .filter(F.col("kind").isNotNull())
                 .groupBy("catalog", "kind").agg(F.count(F.lit(1)).alias("n"))
                 .withColumn("dialect", F.lit("v1")))
        parts.append(comps)
    svc = I.service_rows(non_blank(rows), dialects)
    v1 = (svc.filter(F.col("dialect") == "v1").select("catalog", "dialect", "kind", "id").distinct()
          .groupBy("catalog", "dialect", "kind").agg(F.count(F.lit(1)).alias("n")))
    v2 = (svc.filter(F.col("dialect") == "v2")
          .groupBy("catalog", "dialect", "kind").agg(F.count(F.lit(1)).alias("n")))
    parts += [v1, v2]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("catalog", "dialect", "kind").agg(F.sum("n").alias("n"))


def kind_from_namespace(ns: F.Column) -> F.Column:
    """Kind named by a namespace of either dialect; ``reverse`` for the reverse family."""
    suffix_map = {}
    for k in R.KINDS:
        suffix_map[k.v1_suffix] = k.name
        suffix_map[k.v2_suffix] = k.name
    suffix = F.regexp_replace(ns, r"^(seaf\.company\.ta\.|seaf\.ta\.)", "")
    is_prefixed = ns.startswith(R.V1_PREFIX) | ns.startswith(R.V2_PREFIX)
    return (F.when(is_prefixed & suffix.startswith("reverse."), F.lit("reverse"))
            .when(is_prefixed, F.try_element_at(C.literal_map(suffix_map), suffix)))


def count_catalog_entities(entities: DataFrame) -> DataFrame:
    """Entities per (catalog, kind) over all documents; shard copies count each time."""
    return (entities.filter(F.col("entity_id").isNotNull() & F.col("namespace").isNotNull())
            .select("catalog", kind_from_namespace(F.col("namespace")).alias("kind"))
            .filter(F.col("kind").isNotNull())
            .groupBy("catalog", "kind").agg(F.count(F.lit(1)).alias("n")))


def reconcile_counts(source: DataFrame, dest: DataFrame, keys=("catalog", "kind")) -> DataFrame:
    """Source and destination counts per key; a missing side is 0; OK when equal."""
    keys = list(keys)
    s = source.select(*keys, F.col("n").alias("source_n"))
    d = dest.select(*keys, F.col("n").alias("dest_n"))
    j = s.join(d, keys, "full_outer")
    return j.select(*keys, F.coalesce("source_n", F.lit(0)).cast("bigint").alias("source_n"),
                    F.coalesce("dest_n", F.lit(0)).cast("bigint").alias("dest_n")) \
        .withColumn("status", F.when(F.col("source_n") == F.col("dest_n"), F.lit("OK")).otherwise(F.lit("FAIL")))


def count_exported_rows(rendered: DataFrame) -> DataFrame:
    """Rows per kind on the workbook side of an export.

    Mixed sheets are split by their class label; an unknown label counts as the
    sheet's default kind.
    """
    label_kind = {k.label: k.name for k in R.KINDS if k.label}
    label_kind["Reverse"] = "reverse"
    sheet_default = {"Регионы": "dc_region", "AZ": "dc_az", "DC": "dc", "Офисы": "office",
                     "Сегменты": "network_segment", "Сети": "network", "Сетевые устройства": "components.network",
                     "Сервисы КБ": "kb", "Тех. сервисы": "compute_service", "Связи": "logical_link",
                     "Стенды и окружения": "stand", "Компоненты": "server", "Reverse": "reverse"}
    label_pos = {s: h.index("Класс") + 1 for s, h in R.EXPORT_SHEETS.items() if "Класс" in h}
    label = F.lit(None).cast("string")
    for s, pos in label_pos.items():
        label = F.when(F.col("sheet") == s, F.try_element_at("values", F.lit(pos))).otherwise(label)
    kind = F.coalesce(
        F.when(F.col("sheet").isin(*label_pos), F.try_element_at(C.literal_map(label_kind), label)),
        F.try_element_at(C.literal_map(sheet_default), F.col("sheet")))
    return (rendered.filter(F.col("sheet") != R.EMPTY_SHEET)
            .select("catalog", "profile", kind.alias("kind"))
            .groupBy("catalog", "profile", "kind").agg(F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------------------------
# Dataset diffs
# ---------------------------------------------------------------------------

def _file_name(path: F.Column, catalog: F.Column) -> F.Column:
    """Path of a workbook relative to its catalog folder."""
    prefix = F.concat(catalog, F.lit("/"))
    return F.when(path.startswith(prefix), F.expr("substring(file, length(catalog) + 2)")).otherwise(path)


def diff_workbooks(headers: DataFrame, rows: DataFrame, left: str, right: str,
                   skip_sheet: str = "-----") -> DataFrame:
    """Every difference between two workbook collections (catalogs ``left`` and ``right``).

    Files match by name within the catalog folder.  Reported: files on one side only,
    differing ordered sheet-name lists, differing header lists of a common sheet, and
    each row (cells in header order, null read as '') present more often on one side.
    Row multisets are compared by counting each distinct row per side, so no side is
    ever collected.
    """
    h = (headers.filter(F.col("catalog").isin(left, right) & (F.col("sheet") != skip_sheet))
         .withColumn("side", F.when(F.col("catalog") == left, F.lit("left")).otherwise(F.lit("right")))
         .withColumn("fname", _file_name(F.col("file"), F.col("catalog"))))
    files = h.select("side", "fname").distinct()
    lf = files.filter(F.col("side") == "left").select("fname")
    rf = files.filter(F.col("side") == "right").select("fname")
    null_arr = F.lit(None).cast("array<string>")
    null_long = F.lit(None).cast("bigint")
    missing = lf.join(rf, "fname", "left_anti").select(F.lit("missing_file").alias("kind"), F.col("fname").alias("file"),
                                                        C.null_str().alias("sheet"), F.lit("left").alias("side"),
                                                        null_arr.alias("values"), null_long.alias("count"))
    extra = rf.join(lf, "fname", "left_anti").select(F.lit("extra_file").alias("kind"), F.col("fname").alias("file"),
                                                      C.null_str().alias("sheet"), F.lit("right").alias("side"),
                                                      null_arr.alias("values"), null_long.alias("count"))
    common = lf.join(rf, "fname")
    names = (h.join(common, "fname", "left_semi")
             .groupBy("side", "fname")
             .agg(F.array_sort(F.collect_list(F.struct("sheet_ord", "sheet"))).alias("s"))
             .select("side", "fname", F.transform("s", lambda x: x["sheet"]).alias("names")))
    ln = names.filter(F.col("side") == "left").select("fname", F.col("names").alias("ln"))
    rn = names.filter(F.col("side") == "right").select("fname", F.col("names").alias("rn"))
    sheet_names = (ln.join(rn, "fname").filter(F.col("ln") != F.col("rn"))
                   .select(F.lit("sheet_names").alias("kind"), F.col("fname").alias("file"),
                           C.null_str().alias("sheet"), C.null_str().alias("side"), null_arr.alias("values"),
                           null_long.alias("count")))
    hs = h.join(common, "fname", "left_semi").select("side", "fname", "sheet", "headers")
    lh = hs.filter(F.col("side") == "left").select("fname", "sheet", F.col("headers").alias("lh"))
    rh = hs.filter(F.col("side") == "right").select("fname", "sheet", F.col("headers").alias("rh"))
    common_sheets = lh.join(rh, ["fname", "sheet"])
    header_diff = (common_sheets.filter(F.col("lh") != F.col("rh"))
                   .select(F.lit("headers").alias("kind"), F.col("fname").alias("file"), "sheet",
                           C.null_str().alias("side"), null_arr.alias("values"), null_long.alias("count")))
    r = (rows.dropDuplicates(["row_id"])
         .filter(F.col("catalog").isin(left, right) & (F.col("sheet") != skip_sheet))
         .withColumn("side", F.when(F.col("catalog") == left, F.lit("left")).otherwise(F.lit("right")))
         .withColumn("fname", _file_name(F.col("file"), F.col("catalog"))))
    hdr = hs.select("side", "fname", "sheet", "headers")
    cells = (r.join(hdr, ["side", "fname", "sheet"])
             .join(common_sheets.select("fname", "sheet"), ["fname", "sheet"], "left_semi")
             .select("side", "fname", "sheet",
                     F.transform("headers", lambda k: F.coalesce(F.try_element_at("cells", k), F.lit(""))).alias("values")))
    counted = cells.groupBy("fname", "sheet", "values").agg(
        F.sum(F.when(F.col("side") == "left", 1).otherwise(0)).alias("nl"),
        F.sum(F.when(F.col("side") == "right", 1).otherwise(0)).alias("nr"))
    row_diff = (counted.filter(F.col("nl") != F.col("nr"))
                .select(F.lit("row").alias("kind"), F.col("fname").alias("file"), "sheet",
                        F.when(F.col("nl") > F.col("nr"), F.lit("left")).otherwise(F.lit("right")).alias("side"),
                        "values", F.abs(F.col("nl") - F.col("nr")).cast("bigint").alias("count")))
    return missing.unionByName(extra).unionByName(sheet_names).unionByName(header_diff).unionByName(row_diff)


def diff_catalogs(entities: DataFrame, left: str, right: str) -> DataFrame:
    """Per document name: missing (left only), extra (right only), equal or different.

    A document's content is the mapping namespace -> entity_id -> attributes.  Each
    entry is keyed by (document, namespace, entity_id) and its attributes compared as
    key-sorted JSON (a variant's JSON form orders object keys, keeps nulls and list
    order).  Entries are counted per side with partial aggregation, so no document
    is ever gathered in one place.
    """
    e = (entities.dropDuplicates(["entity_row_id"]).filter(F.col("catalog").isin(left, right))
         .withColumn("side", F.when(F.col("catalog") == left, F.lit("l")).otherwise(F.lit("r"))))
    canon = F.coalesce(F.to_json(A.parse("attrs")), F.concat(F.lit("raw:"), F.col("attrs")))
    entries = e.select("file", "side", "namespace", "entity_id", canon.alias("val"))
    per_entry = (entries.groupBy("file", "namespace", "entity_id", "val")
                 .agg(F.sum(F.when(F.col("side") == "l", 1).otherwise(0)).alias("nl"),
                      F.sum(F.when(F.col("side") == "r", 1).otherwise(0)).alias("nr")))
    per_file = per_entry.groupBy("file").agg(
        F.sum("nl").alias("nl"), F.sum("nr").alias("nr"),
        F.bool_or(F.col("nl") != F.col("nr")).alias("differs"))
    status = (F.when(F.col("nr") == 0, F.lit("missing"))
              .when(F.col("nl") == 0, F.lit("extra"))
              .when(F.col("differs"), F.lit("different"))
              .otherwise(F.lit("equal")))
    return per_file.select("file", status.alias("status"))
