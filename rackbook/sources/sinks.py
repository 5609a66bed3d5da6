"""Publishing catalogs as YAML documents and workbooks as XLSX files, and reading
workbook files back.

Writers run inside the tasks with ``mapInPandas`` and stream their rows, so a task holds
no more than one Arrow batch in memory.  Files go to a folder named by a run ID; a file is
written under a temporary name and renamed, so a retried task simply rewrites it.  After every file is written, a second small
job points each catalog's ``CURRENT`` marker at the run, so readers switch to the new
output only once it is complete.  Earlier runs' folders are left in place.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackbook import registry as R
from rackbook.functions import cleanse as C
from rackbook.sources import xlsx
from rackbook.sources.documents import write_documents
from rackbook.sources.storage import new_file

_WORKBOOKS = "catalog string, file string, n_rows bigint, path string, run_id string, n_cut bigint, error string"


def _commit(spark: SparkSession, summary_path: str, out_root: str) -> None:
    """Point the ``CURRENT`` file of each catalog in the summary at its run."""
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for cat, run in zip(pdf["catalog"], pdf["run_id"]):
                with new_file(out_root, f"{cat}/CURRENT") as out:
                    out.write(run.encode())
            yield pdf
    summary = spark.read.parquet(summary_path)
    whole = summary.groupBy("catalog", "run_id").agg(F.count("error").alias("errors")).filter("errors = 0")
    (whole.select("catalog", "run_id").mapInPandas(mark, "catalog string, run_id string")
     .write.mode("overwrite").parquet(summary_path + "_committed"))


def write_catalog(entities: DataFrame, out_root: str, dialect: str, manifest: DataFrame | None = None,
                  run_id: Column | str | None = None) -> DataFrame:
    """Publish one YAML document per (catalog, file), entities in position order.

    ``entities`` has catalog, kind, file, entity_id, attrs and ord; ``manifest`` (one
    row per catalog with ``files``) becomes the dialect's manifest document.  ``run_id``
    names the run, or, as a column, the run of each catalog.  Returns the summary of
    written documents, read back from the run's summary table.
    """
    spark = entities.sparkSession
    run = F.lit(uuid.uuid4().hex[:12] if run_id is None else run_id)
    ns_map = {k.name: (R.V1_PREFIX + k.v1_suffix if dialect == "v1" else R.V2_PREFIX + k.v2_suffix) for k in R.KINDS}
    folder = F.concat("catalog", F.lit("/_runs/"), run).alias("folder")
    docs = entities.select(folder, "file", F.try_element_at(C.literal_map(ns_map), F.col("kind")).alias("namespace"),
                           "entity_id", "attrs", "ord")
    if manifest is not None:
        docs = docs.unionByName(manifest.select(
            folder, F.lit(R.MANIFEST_NAME[dialect]).alias("file"), F.lit("imports").alias("namespace"),
            F.lit(None).cast("string").alias("entity_id"), F.to_json("files").alias("attrs"),
            F.lit(None).cast(entities.schema["ord"].dataType).alias("ord")))
    summary_path = f"{out_root.rstrip('/')}/_summary/{uuid.uuid4().hex[:12]}"
    (write_documents(docs, out_root)
     .select(F.substring_index("folder", "/_runs/", 1).alias("catalog"), "file", "n_rows", "path",
             F.substring_index("folder", "/", -1).alias("run_id"), F.lit(None).cast("string").alias("error"))
     .write.parquet(summary_path))
    _commit(spark, summary_path, out_root)
    return spark.read.parquet(summary_path).drop("error")


def _workbook_writer(out_root: str, run_id: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for pdf in batches for r in zip(pdf["catalog"], pdf["workbook"], pdf["sheet"], pdf["values"]))
        for (cat, name), of_book in groupby(rows, lambda r: r[:2]):
            n, cut, error = 0, 0, None
            try:
                with new_file(out_root, f"{cat}/_runs/{run_id}/{name}") as out:
                    book = xlsx.WorkbookWriter(out)
                    for sheet, of_sheet in groupby(of_book, lambda r: r[2]):
                        book.start_sheet(sheet, R.EXPORT_SHEETS.get(sheet, [R.EMPTY_HEADER]))
                        for *_, values in of_sheet:
                            book.write_row(list(values))
                            n += 1
                    book.close()
                    cut = book.n_cut
            except ValueError as e:  # values that no workbook can hold: the catalog keeps its last run, the others go on
                error = str(e)
                for _ in of_book:
                    pass
            yield pd.DataFrame([(cat, name, n, f"{out_root}/{cat}/_runs/{run_id}/{name}", run_id, cut, error)])
    return write


def write_workbooks(rows: DataFrame, out_root: str, run_id: str | None = None) -> DataFrame:
    """Publish each (catalog, workbook) of rendered rows as an XLSX file.

    Sheets appear in the export sheet order; each gets its header row.  A workbook
    whose routed sheets are all empty carries the placeholder sheet.  Rows are streamed into
    the file; a sheet that is full goes on in a further one.  The summary says how many
    cells were longer than a workbook can hold (``n_cut``) and which workbooks failed
    (``error``): their catalog keeps its last run.
    """
    spark = rows.sparkSession
    run_id = run_id or uuid.uuid4().hex[:12]
    order = {s: i for i, s in enumerate(list(R.EXPORT_SHEETS) + [R.EMPTY_SHEET])}
    sheet_pos = F.try_element_at(F.create_map(*[x for s, i in order.items() for x in (F.lit(s), F.lit(i))]),
                                 F.col("sheet"))
    staged = (rows.select("catalog", "workbook", "sheet", "values", sheet_pos.alias("_sp"),
                          F.col("ord").alias("_ord") if "ord" in rows.columns else F.lit(None).alias("_ord"))
              .repartition("catalog", "workbook")
              .sortWithinPartitions("catalog", "workbook", "_sp", "_ord"))
    summary_path = f"{out_root.rstrip('/')}/_summary/{run_id}"
    (staged.select("catalog", "workbook", "sheet", "values")
     .mapInPandas(_workbook_writer(out_root.rstrip("/"), run_id), _WORKBOOKS)
     .write.mode("overwrite").parquet(summary_path))
    _commit(spark, summary_path, out_root)
    return spark.read.parquet(summary_path)


_SCANNED = ("catalog string, file string, sheet string, sheet_ord int, headers array<string>, "
            "row_ord bigint, cells map<string,string>, error string")


def scan_workbook_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the XLSX files below ``root`` into one row per sheet row (and one per empty sheet).

    The first folder below ``root`` is the catalog, ``file`` the path from there on.
    The first row of a sheet is its header; cells are keyed by header with blanks as null.
    A sheet that goes on in a further one is read as one.  An unreadable file gives one row
    with ``error`` set and no sheet.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for file, content in zip(pdf["file"], pdf["content"]):
                catalog, out = file.split("/")[0], []
                try:
                    last, n, full = None, 0, False
                    for pos, name, rows in xlsx.read_workbook(bytes(content)):
                        headers = [h if h is not None else "" for h in (rows[0] if rows else [])]
                        if not (full and re.fullmatch(re.escape(last[:24]) + r".* \(\d+\)", name)):
                            last, n = name, 0
                        full = len(rows) >= xlsx.MAX_ROWS
                        if len(rows) <= 1:
                            out.append((catalog, file, last, pos, headers, None, None, None))
                        for r in rows[1:]:
                            n += 1
                            out.append((catalog, file, last, pos, headers, n, {h: r[j] if j < len(r) else None for j, h in enumerate(headers)}, None))
                except Exception as exc:
                    # A corrupt workbook is reported in its row and the other files proceed.
                    out = [(catalog, file, None, None, None, None, None, f"{type(exc).__name__}: {exc}")]
                yield pd.DataFrame(out, columns=["catalog", "file", "sheet", "sheet_ord", "headers", "row_ord", "cells", "error"])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(root)
    plain = re.sub("^file:/*(?=/)", "", root).rstrip("/")  # Spark puts a scheme before local paths
    below = F.col("path").substr(F.instr("path", plain) + len(plain) + 1, F.length("path"))
    return files.select(below.alias("file"), "content").mapInPandas(parse, _SCANNED)
