"""Catalog analytics built on the import and export operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackbook import registry as R
from rackbook.functions import attrs as A
from rackbook.operators import exporters as X
from rackbook.operators import importers as I
from rackbook.operators import quality as Q
from rackbook.operators import reconcile as REC
from rackbook.functions import cleanse as C
from rackbook.operators.sheets import canonical_rows, field, require_id, with_ids
from rackbook.session import scratch_path
from rackbook.sources.tables import once


def approx_distinct_ids(rows: DataFrame) -> DataFrame:
    """Distinct IDs per (catalog, sheet), for capacity dashboards.

    A HyperLogLog sketch can miss the 5% bound on small groups (two IDs sharing a
    register), so the count is exact: IDs are first reduced per (catalog, sheet, id),
    a shuffle keyed by the ID itself so a hot catalog spreads over many tasks, and the
    distinct rows are then counted per (catalog, sheet) with a map-side partial count.
    """
    return (require_id(rows).select("catalog", "sheet", "id").distinct()
            .groupBy("catalog", "sheet").agg(F.count(F.lit(1)).alias("approx_ids")))


# ---------------------------------------------------------------------------
# Link graph
# ---------------------------------------------------------------------------

def link_edges(tagged: DataFrame) -> DataFrame:
    """Directed edges source -> target of every logical and network link."""
    links = tagged.filter(F.col("kind").isin(*R.LINK_KINDS) & F.col("entity_id").isNotNull())
    v = F.col("v")
    return (links.select("catalog", A.text(v, "source").alias("src"),
                         F.explode(A.string_list(v, "target")).alias("dst"))
            .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("dst") != ""))
            .distinct())


def link_reachability(tagged: DataFrame) -> DataFrame:
    """Every (source, reachable) pair of the link graph with its shortest hop count.

    A breadth-first expansion: each round joins the newest frontier with the edges on
    (catalog, node) and keeps pairs not reached before.  The loop runs until no new
    pair appears (the graph's depth).  Each round's new pairs are checkpointed to the
    shared checkpoint folder once, and the reached set is the union of those rounds,
    so lineage stays short, lost executors recover from stable storage, and no round
    rewrites the pairs found before it.
    """
    spark = tagged.sparkSession
    scratch_path(spark, "reach")  # ensures the checkpoint folder is set
    edges = link_edges(tagged).checkpoint()
    frontier = edges.select("catalog", F.col("src").alias("source"), F.col("dst").alias("reachable"),
                            F.lit(1).alias("hops")).checkpoint()
    rounds = [frontier]
    hops = 1
    while True:
        hops += 1
        reached = rounds[0]
        for r in rounds[1:]:
            reached = reached.unionByName(r)
        step = (frontier.select("catalog", "source", F.col("reachable").alias("src"))
                .join(edges, ["catalog", "src"])
                .select("catalog", "source", F.col("dst").alias("reachable"))
                .distinct()
                .join(reached.select("catalog", "source", "reachable"), ["catalog", "source", "reachable"],
                      "left_anti")
                .withColumn("hops", F.lit(hops))
                .checkpoint())
        if step.isEmpty():
            break
        rounds.append(step)
        frontier = step
    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return out.withColumn("hops", F.col("hops").cast("int"))


def dangling_link_ends(entities: DataFrame) -> DataFrame:
    """Link sources and targets that name no entity of the catalog's documents."""
    tagged = X.tag_kinds(X.with_variant(once(entities, "entity_row_id")))
    known = (tagged.filter(F.col("kind") != "reverse").filter(F.col("entity_id").isNotNull())
             .select("catalog", F.col("entity_id").alias("ref")).distinct())
    links = tagged.filter(F.col("kind").isin(*R.LINK_KINDS) & F.col("entity_id").isNotNull())
    v = F.col("v")
    src = links.select("catalog", F.col("entity_id").alias("link_id"), F.lit("source").alias("role"),
                       F.lit(0).alias("pos"), A.text(v, "source").alias("ref"))
    dst = links.select("catalog", F.col("entity_id").alias("link_id"), F.lit("target").alias("role"),
                       F.posexplode(A.string_list(v, "target")).alias("pos", "ref"))
    ends = src.unionByName(dst).filter(F.col("ref").isNotNull())
    return ends.join(known, ["catalog", "ref"], "left_anti").select(
        "catalog", "link_id", "role", F.col("pos").cast("int").alias("pos"), "ref")


def dialect_mix(entities: DataFrame) -> DataFrame:
    """Entities and documents per catalog by namespace spelling."""
    v1 = [R.V1_PREFIX + k.v1_suffix for k in R.KINDS]
    v2 = [R.V2_PREFIX + k.v2_suffix for k in R.KINDS]
    v1_suffixes = {k.v1_suffix for k in R.KINDS}
    alias = [R.V1_PREFIX + k.v2_suffix for k in R.KINDS if k.v2_suffix not in v1_suffixes]
    ns = F.col("namespace")
    spelling = (F.when(ns.isin(*v1), F.lit("v1")).when(ns.isin(*v2), F.lit("v2"))
                .when(ns.isin(*alias), F.lit("alias")).when(ns.startswith(R.REVERSE_PREFIX), F.lit("reverse"))
                .otherwise(F.lit("other")))
    e = once(entities, "entity_row_id").filter(F.col("entity_id").isNotNull() & ns.isNotNull())
    return (e.select("catalog", "file", spelling.alias("spelling"))
            .groupBy("catalog", "spelling")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("file").alias("n_files")))


# ---------------------------------------------------------------------------
# Site hierarchy and network usage (dialect 2 view)
# ---------------------------------------------------------------------------

def devices_by_region(rows: DataFrame) -> DataFrame:
    """Devices per region, following location -> data centre -> zone -> region."""
    v2 = ("v2",)
    dev = I.import_devices(rows, v2).select("catalog", "entity_id", F.col("location").alias("dc_id"))
    dcs = I.import_datacenters(rows, v2).select("catalog", F.col("id").alias("dc_id"),
                                                F.col("availabilityzone").alias("az_id"))
    zones = I.import_zones(rows, v2).select("catalog", F.col("id").alias("az_id"), "region")
    chain = dev.join(dcs, ["catalog", "dc_id"], "left").join(zones, ["catalog", "az_id"], "left")
    return chain.groupBy("catalog", "region").agg(F.count(F.lit(1)).alias("n_devices"))


def orphan_site_refs(rows: DataFrame) -> DataFrame:
    """Zones, data centres and offices whose parent zone or region does not exist."""
    v2 = ("v2",)
    regions = I.import_regions(rows, v2).select("catalog", F.col("id").alias("ref"))
    zones = I.import_zones(rows, v2)
    dcs = I.import_datacenters(rows, v2)
    offices = I.import_offices(rows, v2)
    zone_ids = zones.select("catalog", F.col("id").alias("ref"))
    parts = [
        zones.select("catalog", F.lit("dc_az").alias("child_kind"), F.col("id").alias("child_id"),
                     F.col("region").alias("ref")).join(regions, ["catalog", "ref"], "left_anti"),
        dcs.select("catalog", F.lit("dc").alias("child_kind"), F.col("id").alias("child_id"),
                   F.col("availabilityzone").alias("ref")).join(zone_ids, ["catalog", "ref"], "left_anti"),
        offices.select("catalog", F.lit("office").alias("child_kind"), F.col("id").alias("child_id"),
                       F.col("region").alias("ref")).join(regions, ["catalog", "ref"], "left_anti"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.filter(F.col("ref").isNotNull()).select("catalog", "child_kind", "child_id", "ref")


def network_usage(rows: DataFrame) -> DataFrame:
    """Per network, distinct devices, KB services and technical services referring to it."""
    v2 = ("v2",)
    nets = I.import_networks(rows, v2).select("catalog", F.col("id").alias("network_id"))
    dev_rows = require_id(rows.filter(F.col("sheet") == "Сетевые устройства"))
    devices = (dev_rows.groupBy("catalog", "id")
               .agg(F.min_by(C.split_ids(field("device_networks")), "ord").alias("nets"))
               .select("catalog", "id", F.lit("d").alias("t"), "nets"))
    kb = I.import_kb_services(rows, v2).select("catalog", "id", F.lit("k").alias("t"),
                                               F.col("network_connection").alias("nets"))
    svc = I.import_tech_services(rows, v2).select("catalog", "id", F.lit("s").alias("t"),
                                                  F.col("network_connection").alias("nets"))
    refs = (devices.unionByName(kb).unionByName(svc)
            .select("catalog", "id", "t", F.explode("nets").alias("network_id")).distinct())
    counts = refs.groupBy("catalog", "network_id").agg(
        F.count(F.when(F.col("t") == "d", 1)).alias("n_devices"),
        F.count(F.when(F.col("t") == "k", 1)).alias("n_kb"),
        F.count(F.when(F.col("t") == "s", 1)).alias("n_services"))
    j = nets.join(counts, ["catalog", "network_id"], "left")
    return j.select("catalog", "network_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                               for c in ("n_devices", "n_kb", "n_services")])


def service_type_mix(rows: DataFrame) -> DataFrame:
    """Technical services per (catalog, kind, canonical service type), dialect 2."""
    return (I.import_tech_services(rows, ("v2",))
            .groupBy("catalog", "kind", "service_type").agg(F.count(F.lit(1)).alias("n")))


def import_reconciliation(rows: DataFrame, dialect: str = "v2") -> DataFrame:
    """Expected against written entity counts of importing all given rows."""
    from rackbook.plans.jobs import import_entities
    source = REC.count_source_rows(rows, (dialect,)).drop("dialect")
    written = import_entities(rows, dialect).groupBy("catalog", "kind").agg(F.count(F.lit(1)).alias("n"))
    return REC.reconcile_counts(source, written)


def catalog_quality_scorecard(files: DataFrame, headers: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """One health row per catalog (dialect 2): files, rejects, structure, rows and findings."""
    v2 = ("v2",)
    rows = canonical_rows(sheet_rows)
    f = files.groupBy("catalog").agg(F.count(F.lit(1)).alias("n_files"),
                                     F.count(F.when(~F.col("readable"), 1)).alias("n_unreadable"))
    st = Q.validate_structure(headers, files).filter(F.col("dialect") == "v2")
    st = (st.groupBy("file_id").agg(F.bool_or(F.col("status") == "CRITICAL").alias("c"),
                                   F.bool_or(F.col("status") == "WARN").alias("w"))
          .join(files.select("file_id", "catalog"), "file_id")
          .groupBy("catalog").agg(F.count(F.when(F.col("c"), 1)).alias("n_critical"),
                                  F.count(F.when(F.col("w"), 1)).alias("n_warn")))
    ids = with_ids(rows)
    r = ids.groupBy("catalog").agg(
        F.count(F.when(F.exists(F.map_values("cells"), lambda x: x.isNotNull()), 1)).alias("n_rows"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("n_null_id"))
    dup = Q.duplicate_ids(Q.registrations(rows, v2)).groupBy("catalog").agg(F.count(F.lit(1)).alias("n_duplicates"))
    dang = Q.dangling_network_refs(rows, v2).groupBy("catalog").agg(F.count(F.lit(1)).alias("n_dangling"))
    fail = (import_reconciliation(rows).filter(F.col("status") == "FAIL")
            .groupBy("catalog").agg(F.count(F.lit(1)).alias("n_fail")))
    out = f
    for part in (st, r, dup, dang, fail):
        out = out.join(part, "catalog", "left")
    cols = ["n_files", "n_unreadable", "n_critical", "n_warn", "n_rows", "n_null_id", "n_duplicates",
            "n_dangling", "n_fail"]
    return out.select("catalog", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])
