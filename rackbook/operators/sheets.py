"""Workbook rows: canonical sheets, header fallback, blank rows and IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rackbook import registry as R
from rackbook.functions import cleanse as C
from rackbook.sources.tables import once



def canonical_sheet(sheet: Column | str) -> Column:
    """Canonical sheet name after aliasing, or null for an unknown sheet."""
    s = F.col(sheet) if isinstance(sheet, str) else sheet
    aliased = F.coalesce(F.try_element_at(C.literal_map(R.SHEET_ALIASES), s), s)
    return F.when(aliased.isin(*R.CANONICAL_SHEETS), aliased)


def cell(header: str) -> Column:
    """Raw text of one header's cell; null when blank or when the sheet lacks the column."""
    return F.try_element_at(F.col("cells"), F.lit(header))


def field(name: str) -> Column:
    """Raw cell of a field, reading the alternative header when the preferred column is absent.

    ``name`` is a header, or a field of :data:`registry.HEADER_ALTERNATIVES`.  The
    preferred column wins whenever the sheet has it, even if its cell is blank.
    """
    if name not in R.HEADER_ALTERNATIVES:
        return cell(name)
    first, second = R.HEADER_ALTERNATIVES[name]
    return F.when(F.map_contains_key(F.col("cells"), F.lit(first)), cell(first)).otherwise(cell(second))


def row_id_field(sheet_col: str = "sheet") -> Column:
    """Raw ID cell of a row, by its canonical sheet."""
    plain = {s: f for s, f in R.SHEET_ID_FIELD.items() if f not in R.HEADER_ALTERNATIVES}
    first, second = R.HEADER_ALTERNATIVES["device_id"]
    header = (F.when((F.col(sheet_col) == "Сетевые устройства"),
                     F.when(F.map_contains_key(F.col("cells"), F.lit(first)), F.lit(first)).otherwise(F.lit(second)))
              .otherwise(F.try_element_at(C.literal_map(plain), F.col(sheet_col))))
    return F.try_element_at(F.col("cells"), header)


def clean(name: str) -> Column:
    """Cleaned text of a field from the row's ``clean`` map (see :func:`canonical_rows`)."""
    if name not in R.HEADER_ALTERNATIVES:
        return F.try_element_at(F.col("clean"), F.lit(name))
    first, second = R.HEADER_ALTERNATIVES[name]
    pick = F.when(F.map_contains_key(F.col("cells"), F.lit(first)), F.lit(first)).otherwise(F.lit(second))
    return F.try_element_at(F.col("clean"), pick)


def ord_struct() -> Column:
    """Position of a row within its catalog: file, sheet, row, then row ID for ties."""
    return F.struct("file_ord", "sheet_ord", "row_ord", "row_id")


def resolve_sheets(headers: DataFrame) -> DataFrame:
    """Canonical name of every recognised sheet, and whether it is the one converted.

    When a workbook carries two spellings of a sheet, only the one with the smallest
    ``sheet_ord`` is used.  Unknown sheets are absent.
    """
    w = Window.partitionBy("file_id", "canonical")
    return (headers.withColumn("canonical", canonical_sheet("sheet"))
            .filter(F.col("canonical").isNotNull())
            .withColumn("used", F.col("sheet_ord") == F.min("sheet_ord").over(w)))


def canonical_rows(rows: DataFrame, headers: DataFrame | None = None, only: tuple[str, ...] | None = None) -> DataFrame:
    """Rows of the ten canonical sheets, each ``row_id`` once, with ``sheet`` canonical.

    Given the sheet headers, rows of a second spelling of a sheet in the same workbook
    are dropped.  Adds ``raw_sheet`` (as written), ``ord``, the raw ``id_raw`` cell and
    the cleaned ``id``, and ``clean``: every cell cleaned once, which field readers look
    up by header.  ``only`` names the headers that the job reads; other cells are dropped
    before replays are removed, as that shuffles and sorts the rows with their cells.
    """
    if only is not None:
        rows = rows.withColumn("cells", F.map_filter("cells", lambda header, _: header.isin(*only)))
    df = once(rows, "row_id")
    if headers is not None:
        unused = resolve_sheets(headers).filter(~F.col("used")).select("file_id", "sheet")
        df = df.join(unused, ["file_id", "sheet"], "left_anti")
    df = (df.withColumn("raw_sheet", F.col("sheet"))
          .withColumn("sheet", canonical_sheet("raw_sheet"))
          .filter(F.col("sheet").isNotNull()))
    return (df.withColumn("ord", ord_struct()).withColumn("id_raw", row_id_field())
            .withColumn("id", C.clean_id(F.col("id_raw")))
            .withColumn("clean", C.clean_cells("cells")))


def non_blank(df: DataFrame) -> DataFrame:
    """Rows with at least one non-null cell (whitespace-only cells count as present)."""
    return df.filter(F.exists(F.map_values("cells"), lambda v: v.isNotNull()))


def drop_blank_rows(rows: DataFrame) -> DataFrame:
    return non_blank(once(rows, "row_id")).select("row_id", "catalog", "file", "sheet", "row_ord")


def with_ids(df: DataFrame) -> DataFrame:
    """Adds the cleaned ``id`` of each canonical row."""
    if "id" in df.columns:
        return df
    return df.withColumn("id", C.clean_id(F.col("id_raw")))


def require_id(df: DataFrame) -> DataFrame:
    """Canonical rows whose cleaned ID is present."""
    return with_ids(df).filter(F.col("id").isNotNull())


def resolve_headers(rows: DataFrame) -> DataFrame:
    """Per row and two-spelling field, the raw cell chosen by the header fallback."""
    df = once(rows, "row_id")
    parts = []
    for name, (first, second) in R.HEADER_ALTERNATIVES.items():
        has = F.map_contains_key("cells", F.lit(first)) | F.map_contains_key("cells", F.lit(second))
        parts.append(F.when(has, F.struct(F.lit(name).alias("field"), field(name).alias("value"))))
    return (df.select("row_id", F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())).alias("r"))
            .select("row_id", "r.field", "r.value"))
