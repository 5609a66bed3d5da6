"""Streaming ingestion of workbook rows.

Rows arrive as new Parquet files in the staging folder.  Each job reads them with
``readStream``, and merges every micro-batch into a table under the cluster's
shared checkpoint folder with ``foreachBatch``.  A batch writes only to a path named
by its batch ID (overwritten on a retry), and reads only what earlier batches wrote,
so a restarted query neither loses nor repeats rows.  Late rows are kept: nothing is
dropped by a watermark, because replays are removed exactly against the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackbook.functions import cleanse as C
from rackbook.operators import importers as I
from rackbook.operators.sheets import canonical_sheet, cell
from rackbook.session import scratch_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _batches(spark: SparkSession, root: str, before: int) -> list[int]:
    """IDs of the batches already committed under ``root`` that precede ``before``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    ids = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            b = int(name.split("=", 1)[1])
            if b < before:
                ids.append(b)
    return sorted(ids)


def row_stream(spark: SparkSession, base: str, max_files: int = 64) -> DataFrame:
    """The staged ``sheet_rows``, one file or a folder of part files, as a stream."""
    table = f"{base.rstrip('/')}/sheet_rows.parquet"
    schema = spark.read.parquet(table).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            # A pattern, as a stream takes a plain path for a folder.
            .parquet(f"{base.rstrip('/')}/sheet_rows*.parquet"))


def _run(stream: DataFrame, state: str, handler) -> None:
    q = (stream.writeStream.foreachBatch(handler)
         .option("checkpointLocation", f"{state}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def ingest_unique(spark: SparkSession, stream: DataFrame, state: str, key: str = "row_id") -> str:
    """Append each batch's rows that no earlier batch held (by ``key``) to ``state/rows``."""
    rows_root = f"{state}/rows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates([key])
        earlier = _batches(spark, rows_root, batch_id)
        if earlier:
            seen = spark.read.parquet(*[f"{rows_root}/batch={b}" for b in earlier]).select(key)
            new = new.join(seen, key, "left_anti")
        new.write.mode("overwrite").parquet(f"{rows_root}/batch={batch_id}")

    _run(stream, state, handle)
    return rows_root


def _read_committed(spark: SparkSession, root: str, schema) -> DataFrame:
    done = _batches(spark, root, 1 << 62)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*[f"{root}/batch={b}" for b in done])


def stream_rows_per_day(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Rows ingested per catalog and calendar day, and how many arrived over a day late."""
    state = state or scratch_path(spark, "rows-per-day")
    stream = row_stream(spark, base).select("row_id", "catalog", "ingested_at", "edited_at")
    root = ingest_unique(spark, stream, state)
    rows = _read_committed(spark, root, stream.schema)
    late = F.col("ingested_at") > F.col("edited_at") + F.expr("INTERVAL 24 HOURS")
    return (rows.groupBy("catalog", F.to_date("ingested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(late, 1)).alias("n_late")))


def stream_sheet_ingest(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Each distinct row of the latest saved version of its workbook."""
    state = state or scratch_path(spark, "sheet-ingest")
    stream = row_stream(spark, base).select("row_id", "catalog", "file", "sheet", "row_ord", "cells", "edited_at")
    root = ingest_unique(spark, stream, state)
    rows = _read_committed(spark, root, stream.schema)
    latest = rows.groupBy("catalog", "file").agg(F.max("edited_at").alias("edited_at"))
    return rows.join(latest, ["catalog", "file", "edited_at"], "left_semi").select(
        "row_id", "catalog", "file", "sheet", "row_ord", "cells", F.col("edited_at").cast("timestamp"))


def _network_version(df: DataFrame) -> DataFrame:
    """Network fields of network-sheet rows with an ID, and the version order key."""
    nets = df.withColumn("sheet", canonical_sheet("sheet")).filter(F.col("sheet") == "Сети")
    nets = nets.withColumn("id", C.clean_id(cell("ID Network"))).filter(F.col("id").isNotNull())
    nets = nets.withColumn("clean", C.clean_cells("cells")).withColumn("_ntype", I.ct("Тип сети"))
    p = I.network_payload()
    return nets.select("catalog", "id", F.struct("edited_at", "file_ord", "row_ord", "row_id").alias("version"),
                       F.struct(p["type"].alias("type"), p["location"].alias("location"),
                                p["segment"].alias("segment"), p["vlan"].alias("vlan"),
                                p["ipnetwork"].alias("ipnetwork"), p["wan_ip"].alias("wan_ip"),
                                F.col("edited_at").alias("updated_at")).alias("net"))


def _latest(df: DataFrame) -> DataFrame:
    return (df.groupBy("catalog", "id").agg(F.max_by("net", "version").alias("net"), F.max("version").alias("version"))
            .select("catalog", "id", "version", "net"))


def stream_network_upserts(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """The current network table of each catalog, upserted from streamed network rows.

    Each batch reduces its rows to the latest version per (catalog, id), merges them
    with the table written by the previous batch and writes the merged table as a new
    version named by the batch ID.  The result is the last committed version.
    """
    state = state or scratch_path(spark, "network-upserts")
    table_root = f"{state}/table"
    stream = row_stream(spark, base)

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = _latest(_network_version(batch.dropDuplicates(["row_id"])))
        earlier = _batches(spark, table_root, batch_id)
        if earlier:
            current = spark.read.parquet(f"{table_root}/batch={earlier[-1]}")
            updates = _latest(current.unionByName(updates))
        updates.write.mode("overwrite").parquet(f"{table_root}/batch={batch_id}")

    _run(stream, state, handle)
    done = _batches(spark, table_root, 1 << 62)
    if not done:
        nothing = spark.read.parquet(f"{base.rstrip('/')}/sheet_rows.parquet").where(F.lit(False))
        table = _latest(_network_version(nothing))
    else:
        table = spark.read.parquet(f"{table_root}/batch={done[-1]}")
    return table.select("catalog", "id", "net.type", "net.location", "net.segment", "net.vlan", "net.ipnetwork",
                        "net.wan_ip", F.col("net.updated_at").cast("timestamp").alias("updated_at"))

