"""YAML entities -> sheet rows, per export profile.

Entities are tagged with their kind and class label by constant maps made from the
namespace registry (about a hundred spellings).  Attributes are parsed
once into a variant and rendered as written: values are not cleaned on export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackbook import registry as R
from rackbook.functions import attrs as A
from rackbook.functions import cleanse as C
from rackbook.operators.quality import effective_runs, run_targets


def with_variant(entities: DataFrame) -> DataFrame:
    return entities.withColumn("v", A.parse("attrs"))


def _registry(profile: str | None) -> dict[str, tuple[str, str]]:
    """Kind and label of each namespace that the profile, or either dialect, knows."""
    if profile is None:
        return {ns: (kind, label) for ns, kind, label in R.any_dialect_namespace_rows()}
    return {ns: (kind, label) for p, ns, kind, label in R.namespace_rows() if p == profile}


def tag_kinds(entities: DataFrame, profile: str | None = None) -> DataFrame:
    """Entities with a registered namespace, tagged with ``kind`` and ``label``.

    ``profile`` None accepts every spelling of a kind in either dialect (and the
    reverse family), which is what the single-sheet exporters read.  The reverse
    family (``seaf.ta.reverse.*``) is matched by prefix in ``v2_full`` and by default.
    """
    # Constant maps rather than a join: filters on the kind then reach the scan.
    known = _registry(profile)
    tagged = entities.filter(F.col("namespace").isNotNull()).withColumns({
        name: F.try_element_at(C.literal_map({ns: of[i] for ns, of in known.items()}), F.col("namespace"))
        for i, name in enumerate(("kind", "label"))})
    if profile in (None, "v2_full"):
        rev = F.col("namespace").startswith(R.REVERSE_PREFIX)
        tagged = (tagged.withColumn("kind", F.when(rev, F.lit("reverse")).otherwise(F.col("kind")))
                  .withColumn("label", F.when(rev, F.lit("Reverse")).otherwise(F.col("label"))))
    return tagged.filter(F.col("kind").isNotNull())


def resolve_kinds(entities: DataFrame) -> DataFrame:
    """One row per entity and export profile that registers its namespace."""
    parts = [tag_kinds(entities, p).select("entity_row_id", F.lit(p).alias("profile"), "kind", "label")
             for p in R.EXPORT_PROFILES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_shards(tagged: DataFrame, kinds: tuple[str, ...] = ("network",)) -> DataFrame:
    """One row per (catalog, kind, entity_id) for sharded kinds; the last file wins.

    Files are ordered by ``file_ord`` then path.  ``n_copies`` counts the rows merged
    and ``first_ord`` is the smallest position of the ID.
    """
    df = tagged.filter(F.col("kind").isin(*kinds) & F.col("entity_id").isNotNull())
    pos = F.struct("file_ord", "ns_ord", "entity_ord")
    last = F.struct("file_ord", "file", "ns_ord", "entity_ord", "entity_row_id")
    keep = [c for c in df.columns if c not in ("catalog", "kind", "entity_id")]
    g = (df.withColumn("_pos", pos).withColumn("_last", last)
         .groupBy("catalog", "kind", "entity_id")
         .agg(F.max_by(F.struct(*keep), "_last").alias("w"), F.min("_pos").alias("first_ord"),
              F.count(F.lit(1)).alias("n_copies")))
    return g.select("catalog", "kind", "entity_id", *[F.col("w." + c).alias(c) for c in keep],
                    "first_ord", "n_copies")


# ---------------------------------------------------------------------------
# Sheet renderers.  Each returns entity_row_id, catalog, position columns, then the
# sheet's columns in header order.
# ---------------------------------------------------------------------------

_POS = ["entity_row_id", "catalog", "file", "file_ord", "ns_ord", "entity_ord"]


def _t(key: str) -> Column:
    return A.text(F.col("v"), key)


def _fl(key: str) -> Column:
    return A.format_list(F.col("v"), key)


def _of(tagged: DataFrame, kinds) -> DataFrame:
    kinds = (kinds,) if isinstance(kinds, str) else tuple(kinds)
    return tagged.filter(F.col("kind").isin(*kinds) & F.col("entity_id").isNotNull())


def export_regions(tagged: DataFrame) -> DataFrame:
    return _of(tagged, "dc_region").select(*_POS, F.col("entity_id").alias("id"), _t("title").alias("title"),
                                           _t("description").alias("description"))


def export_zones(tagged: DataFrame) -> DataFrame:
    return _of(tagged, "dc_az").select(*_POS, F.col("entity_id").alias("id"), *[_t(k).alias(k) for k in
                                       ("title", "description", "vendor", "region")])


def export_datacenters(tagged: DataFrame) -> DataFrame:
    keys = ("title", "description", "vendor", "tier", "type", "rack_qty", "address", "ownership", "availabilityzone")
    return _of(tagged, "dc").select(*_POS, F.col("entity_id").alias("id"), *[_t(k).alias(k) for k in keys])


def export_offices(tagged: DataFrame) -> DataFrame:
    return _of(tagged, "office").select(*_POS, F.col("entity_id").alias("id"),
                                        *[_t(k).alias(k) for k in ("title", "description", "address", "region")])


def export_segments(tagged: DataFrame) -> DataFrame:
    return _of(tagged, "network_segment").select(*_POS, F.col("entity_id").alias("id"), _t("title").alias("title"),
                                                 _t("description").alias("description"),
                                                 _t("sber.location").alias("location"), _t("sber.zone").alias("zone"))


def export_networks(tagged: DataFrame) -> DataFrame:
    provider = _t("provider")
    return _of(tagged, "network").select(
        *_POS, F.col("entity_id").alias("id"), _t("title").alias("title"), _t("description").alias("description"),
        _t("type").alias("type"), _t("vlan").alias("vlan"), _t("VRF").alias("vrf"),
        F.when(provider.isNull() | (provider == ""), _t("sber.provider")).otherwise(provider).alias("provider"),
        _t("lan_type").alias("lan_type"), _t("ipnetwork").alias("ipnetwork"), _t("wan_ip").alias("wan_ip"),
        _fl("location").alias("location"), _fl("segment").alias("segment"))


def export_devices(tagged: DataFrame) -> DataFrame:
    keys = ("title", "realization_type", "type", "model", "purpose", "address", "description", "segment")
    return _of(tagged, "components.network").select(*_POS, F.col("entity_id").alias("id"),
                                                    *[_t(k).alias(k) for k in keys],
                                                    _fl("network_connection").alias("network_connection"))


def export_kb_services(tagged: DataFrame) -> DataFrame:
    keys = ("tag", "description", "technology", "software_name", "status")
    return _of(tagged, "kb").select(*_POS, F.col("entity_id").alias("id"), *[_t(k).alias(k) for k in keys],
                                    _fl("network_connection").alias("network_connection"))


_TYPED_LABELS = ("Compute Service", "Cluster", "Cluster Virtualization", "K8s Cluster")
_RESERVED_LABELS = ("Cluster", "Cluster Virtualization", "K8s Cluster")


def export_tech_services(tagged: DataFrame) -> DataFrame:
    v = F.col("v")
    explicit = A.string_list(v, "location")
    nets = A.string_list(v, "network_connection")
    locs = C.infer_locations(explicit, nets)
    st_value = A.value(v, "service_type")
    st_text = F.when(F.schema_of_variant(st_value) == "STRING", F.try_variant_get(st_value, "$", "string"))
    label = F.col("label")
    return _of(tagged, R.TECH_SERVICE_KINDS).select(
        *_POS, F.col("entity_id").alias("id"), _t("title").alias("title"), _t("description").alias("description"),
        _fl("network_connection").alias("network_connection"),
        F.array_join(F.array_sort(F.filter(locs, lambda x: x != "")), ", ").alias("location"),
        label.alias("label"),
        F.when(label.isin(*_TYPED_LABELS), F.coalesce(C.fold_homoglyphs(st_text), F.lit(R.DEFAULT_SERVICE_TYPE)))
        .alias("service_type"),
        F.when(label.isin(*_RESERVED_LABELS), _t("reservation_type")).alias("reservation_type"))


def _truthy_value(x: Column) -> Column:
    return (x.isNotNull() & ~F.is_variant_null(x) & (A.format_list_value(x) != "")) | \
        (F.try_variant_get(x, "$", "array<variant>").isNotNull() & (F.to_json(x) != "[]"))


def export_components(tagged: DataFrame, kinds=R.COMPONENT_KINDS) -> DataFrame:
    v = F.col("v")
    t = _t("type")
    nc = A.value(v, "network_connection")
    return _of(tagged, kinds).select(
        *_POS, F.col("entity_id").alias("id"), _t("title").alias("title"), _t("description").alias("description"),
        F.col("label"), F.when(t.isNull() | (t == ""), _t("device_type")).otherwise(t).alias("type"),
        _fl("location").alias("location"),
        F.when(_truthy_value(nc), A.format_list_value(nc)).otherwise(_fl("subnets")).alias("networks"),
        _t("segment").alias("segment"))


def export_links(tagged: DataFrame) -> DataFrame:
    return _of(tagged, R.LINK_KINDS).select(
        *_POS, F.col("entity_id").alias("id"), _t("description").alias("description"), F.col("label"),
        _t("source").alias("source"), _fl("target").alias("target"), _t("direction").alias("direction"),
        _fl("network_connection").alias("network_connection"))


def export_stands(tagged: DataFrame) -> DataFrame:
    return _of(tagged, R.STAND_KINDS).select(*_POS, F.col("entity_id").alias("id"), _t("title").alias("title"),
                                             _t("description").alias("description"), F.col("label"))


def export_reverse(tagged: DataFrame) -> DataFrame:
    df = tagged.filter(F.col("namespace").startswith(R.REVERSE_PREFIX) & F.col("entity_id").isNotNull())
    return df.select(*_POS, F.expr(f"substring(namespace, {len(R.REVERSE_PREFIX) + 1})").alias("namespace"),
                     F.col("entity_id").alias("id"), *[_t(k).alias(k) for k in ("name", "type")],
                     _t("vpc_id").alias("vpc"), _t("az").alias("az"), _fl("subnets").alias("subnets"),
                     _t("description").alias("description"))


# Sheet -> (renderer, number of leading position columns to drop).
def sheet_renderers(profile: str) -> dict[str, callable]:
    comps = R.COMPONENT_KINDS + (("components.network",) if profile == "v1" else ())
    return {
        "Регионы": export_regions, "AZ": export_zones, "DC": export_datacenters, "Офисы": export_offices,
        "Сегменты": export_segments, "Сети": export_networks, "Сетевые устройства": export_devices,
        "Сервисы КБ": export_kb_services, "Тех. сервисы": export_tech_services,
        "Компоненты": lambda t: export_components(t, comps),
        "Связи": export_links, "Стенды и окружения": export_stands, "Reverse": export_reverse,
    }


def sheet_rows(tagged: DataFrame, profile: str) -> DataFrame:
    """Every rendered sheet row of the profile: catalog, sheet, values in header order."""
    parts = []
    for sheet, fn in sheet_renderers(profile).items():
        df = fn(tagged)
        cols = [c for c in df.columns if c not in _POS]
        values = F.array(*[F.col(c).cast("string") for c in cols])
        parts.append(df.select("catalog", F.lit(sheet).alias("sheet"), "entity_row_id",
                               F.struct("file_ord", "file", "ns_ord", "entity_ord").alias("ord"),
                               values.alias("values")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Routing
# ---------------------------------------------------------------------------

def _routes_table(spark: SparkSession) -> DataFrame:
    rows = []
    for profile in R.EXPORT_PROFILES:
        last = [r[0] for r in R.ROUTES].index(R.LAST_ROUTE[profile])
        for i, (rule, token, sheets) in enumerate(R.ROUTES[: last + 1]):
            for s in sheets:
                if s == "Сетевые устройства" and profile == "v1":
                    continue
                exact = list(R.TECH_EXACT_NAMES[profile]) if rule == "tech" else []
                rows.append((profile, token, exact, s))
    return spark.createDataFrame(rows, "profile string, token string, exact array<string>, sheet string")


def route_sheets(runs: DataFrame) -> DataFrame:
    """Sheets each requested export workbook receives, by substrings of its name.

    The routing rules are a fixed table of about 40 rows, broadcast and matched with
    a join on the profile plus a ``contains`` condition.
    """
    spark = runs.sparkSession
    targets = (run_targets(runs.filter(F.col("action") == "export"))
               .withColumnRenamed("path", "target")
               .withColumn("n", F.lower("target")))
    routes = F.broadcast(_routes_table(spark))
    cond = (targets["profile"] == routes["profile"]) & (
        targets["n"].contains(routes["token"]) | F.array_contains(routes["exact"], targets["n"]))
    return (targets.join(routes, cond)
            .select("request_id", "catalog", targets["profile"], "target_pos", "target", "sheet")
            .dropDuplicates(["request_id", "target", "sheet"]))


def export_runs(runs: DataFrame, profile: str) -> DataFrame:
    return runs.filter((F.col("action") == "export") & (F.col("profile") == profile))


def effective(requests: DataFrame) -> DataFrame:
    return effective_runs(requests)
