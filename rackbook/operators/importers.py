"""Workbook sheets -> typed entity tables, for both dialects.

Each builder takes canonical rows (:func:`rackbook.operators.sheets.canonical_rows`)
and returns one row per entity.  Duplicate IDs are resolved with grouped
``min_by``/``max_by`` over the row position, so a hot ID is pre-aggregated on the
map side instead of being collected into one task.  Dialect 2 keeps the first row
of an ID; dialect 1 takes the last row's values at the first row's position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackbook import registry as R
from rackbook.functions import cleanse as C
from rackbook.operators.sheets import cell, clean, field, require_id

DIALECTS = ("v1", "v2")


def ct(header: str) -> Column:
    """Cleaned text of a header or two-spelling field."""
    return clean(header)


def ci(header: str) -> Column:
    """Cleaned ID of a header or two-spelling field."""
    return F.regexp_replace(clean(header), " ", "")


def sheet_rows_of(rows: DataFrame, sheet: str) -> DataFrame:
    """Canonical rows of one sheet that carry an ID."""
    return require_id(rows.filter(F.col("sheet") == sheet))


def resolve_ids(df: DataFrame, keys: list[str], payload: dict[str, Column],
                dialects: tuple[str, ...] = DIALECTS, order: str = "ord") -> DataFrame:
    """One row per key and dialect: v2 keeps the first row, v1 takes the last row's values.

    Adds ``winner_row_id``, ``first_row_id``, ``first_ord`` and ``n`` (rows merged).
    """
    p = F.struct(*[c.alias(k) for k, c in payload.items()], F.col("row_id").alias("_row_id"))
    staged = df.select(*keys, order, "row_id", p.alias("_p"))
    aggs = [F.min(order).alias("first_ord"), F.count(F.lit(1)).alias("n"),
            F.min_by("row_id", order).alias("first_row_id")]
    if "v2" in dialects:
        aggs.append(F.min_by("_p", order).alias("_v2"))
    if "v1" in dialects:
        aggs.append(F.max_by("_p", order).alias("_v1"))
    g = staged.groupBy(*keys).agg(*aggs)
    pick = F.explode(F.array(*[F.struct(F.lit(d).alias("dialect"), F.col("_" + d).alias("w")) for d in dialects]))
    out = g.select(*keys, "first_ord", "n", "first_row_id", pick.alias("_d"))
    cols = [F.col("_d.w." + k).alias(k) for k in payload]
    return out.select(*keys, F.col("_d.dialect").alias("dialect"), *cols,
                      F.col("_d.w._row_id").alias("winner_row_id"), "first_row_id", "first_ord", "n")


# ---------------------------------------------------------------------------
# Sites: regions, zones, data centres, offices
# ---------------------------------------------------------------------------

def import_regions(rows: DataFrame, dialects=DIALECTS) -> DataFrame:
    df = sheet_rows_of(rows, "Регионы")
    out = resolve_ids(df, ["catalog", "id"], {"title": ct("Наименование"), "description": ct("Описание")}, dialects)
    return out.withColumn("external_id", C.external_id("id"))


def import_zones(rows: DataFrame, dialects=DIALECTS) -> DataFrame:
    df = sheet_rows_of(rows, "AZ")
    out = resolve_ids(df, ["catalog", "id"], {
        "description": ct("Описание"), "region": ci("Регион"), "title": ct("Наименование"),
        "vendor": ct("Поставщик")}, dialects)
    return out.withColumn("external_id", C.external_id("id"))


def import_datacenters(rows: DataFrame, dialects=DIALECTS) -> DataFrame:
    df = sheet_rows_of(rows, "DC")
    out = resolve_ids(df, ["catalog", "id"], {
        "address": ct("Адрес"), "availabilityzone": ci("AZ"), "description": ct("Описание"),
        "ownership": ct("Форма владения"), "rack_qty": ct("Кол-во стоек"), "tier": ct("Tier"),
        "title": ct("Наименование"), "type": ct("Тип"), "vendor": ct("Поставщик")}, dialects)
    return out.withColumn("external_id", C.external_id("id"))


def import_offices(rows: DataFrame, dialects=DIALECTS) -> DataFrame:
    df = sheet_rows_of(rows, "Офисы")
    out = resolve_ids(df, ["catalog", "id"], {
        "address": ct("Адрес"), "description": ct("Описание"), "region": ci("Регион"),
        "title": ct("Наименование")}, dialects)
    return out.withColumn("external_id", C.external_id("id"))


# ---------------------------------------------------------------------------
# Segments and networks
# ---------------------------------------------------------------------------

def import_segments(rows: DataFrame, dialects=DIALECTS) -> DataFrame:
    df = sheet_rows_of(rows, "Сегменты")
    return resolve_ids(df, ["catalog", "id"], {
        "title": ct("Наименование"), "description": ct("Описание"),
        "location": F.try_element_at(C.split_clean_locations(ct("Расположение")), F.lit(1)),
        "zone": ct("Зона")}, dialects)


def network_payload() -> dict[str, Column]:
    """Network fields; expects the cleaned type in column ``_ntype``."""
    ntype = F.col("_ntype")
    lan = ntype == "LAN"
    return {
        "title": ct("Наименование"), "description": ct("Описание"), "type": ntype,
        "location": C.split_clean_locations(ct("Расположение")),
        "segment": C.split_ids(field("network_segment")),
        "vlan": F.when(lan, C.coerce_clean_vlan(ct("VLAN"))),
        "ipnetwork": F.when(lan, ct("Адрес сети")),
        "lan_type": F.when(lan, ct("lan_type")),
        "wan_ip": F.when(ntype == "WAN", ct("WAN Адрес")),
        "provider": ct("Провайдер"),
        "vrf": ct("vrf"),
    }


def import_networks(rows: DataFrame, dialects=DIALECTS) -> DataFrame:
    df = sheet_rows_of(rows, "Сети").withColumn("_ntype", ct("Тип сети"))
    return resolve_ids(df, ["catalog", "id"], network_payload(), dialects)


def partition_networks(networks: DataFrame) -> DataFrame:
    """One row per network and shard token; networks without a location go to ``misc``.

    The token prefix is the first dot segment of the catalog's first network (by
    position), or empty when that ID has no dot.  It is found with a grouped
    ``min_by`` (one small row per catalog and dialect) and joined back.
    """
    first = (networks.groupBy("catalog", "dialect")
             .agg(F.min_by("id", "first_ord").alias("first_id"))
             .select("catalog", "dialect",
                     F.when(F.col("first_id").contains("."), F.substring_index("first_id", ".", 1))
                     .otherwise(F.lit("")).alias("prefix")))
    tokens = (networks.join(first, ["catalog", "dialect"])
              .select("catalog", "dialect", "id", "first_ord",
                      F.when(F.size("location") > 0,
                             F.array_distinct(F.transform("location", lambda l: C.location_token(l, F.col("prefix")))))
                      .otherwise(F.array(F.lit("misc"))).alias("tokens")))
    return (tokens.select("catalog", "dialect", "id", "first_ord", F.explode("tokens").alias("token"))
            .withColumn("file", F.concat(F.lit("networks_"), F.col("token"), F.lit(".yaml"))))


def location_tokens(networks: DataFrame) -> DataFrame:
    """Per network and location element, the shard token it names."""
    first = (networks.groupBy("catalog", "dialect")
             .agg(F.min_by("id", "first_ord").alias("first_id"))
             .select("catalog", "dialect",
                     F.when(F.col("first_id").contains("."), F.substring_index("first_id", ".", 1))
                     .otherwise(F.lit("")).alias("prefix")))
    return (networks.join(first, ["catalog", "dialect"])
            .select("catalog", "dialect", F.col("id").alias("network_id"), "prefix",
                    F.explode("location").alias("location"))
            .withColumn("token", C.location_token(F.col("location"), F.col("prefix"))))


# ---------------------------------------------------------------------------
# Devices and components
# ---------------------------------------------------------------------------

def fan_out(df: DataFrame, locs: Column) -> DataFrame:
    """One row per location when a row has two or more, with ID ``<id>-<last segment>``."""
    many = F.transform(locs, lambda l: F.struct(F.concat(F.col("id"), F.lit("-"), C.external_id(l)).alias("entity_id"),
                                                l.alias("location")))
    one = F.array(F.struct(F.col("id").alias("entity_id"), F.try_element_at(locs, F.lit(1)).alias("location")))
    return (df.withColumn("_fan", F.when(F.size(locs) >= 2, many).otherwise(one))
            .select("*", F.posexplode("_fan").alias("pos", "_f"))
            .withColumn("entity_id", F.col("_f.entity_id")).withColumn("location", F.col("_f.location"))
            .drop("_fan", "_f"))


def fan_out_locations(rows: DataFrame) -> DataFrame:
    """Per device row (and v1 network-device component row), its fanned-out entities."""
    devices = sheet_rows_of(rows, "Сетевые устройства").withColumn("_locs", C.split_clean_locations(ct("Расположение")))
    comps = (sheet_rows_of(rows, "Компоненты")
             .filter(ct("Класс") == "Network Device")
             .withColumn("_locs", C.split_clean_locations(ct("Локация"))))
    both = devices.unionByName(comps)
    return fan_out(both, F.col("_locs")).select("row_id", "pos", "entity_id", "location")


def device_payload() -> dict[str, Column]:
    return {
        "title": F.coalesce(ct("Наименование"), F.col("id")),
        "realization_type": ct("Тип реализации"),
        "type": ct("device_type"),
        "network_connection": C.split_ids(field("device_networks")),
        "segment": ci("device_segment"),
        "model": ct("Модель"), "purpose": ct("Назначение"), "address": ct("IP адрес"),
        "description": ct("Описание"),
    }


def _last_by_entity(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Later rows (by position, then fan-out index) win on an equal final entity ID."""
    w = F.struct("ord", "pos")
    g = (df.select(*keys, "ord", "pos", "id", "row_id", F.struct(*cols).alias("_p"))
         .groupBy(*keys).agg(F.max_by(F.struct("_p", "id", "row_id"), w).alias("_w"), F.min("ord").alias("first_ord")))
    return g.select(*keys, *[F.col("_w._p." + c).alias(c) for c in cols],
                    F.col("_w.id").alias("id"), F.col("_w.row_id").alias("row_id"), "first_ord")


_DEVICE_COLS = ["title", "realization_type", "type", "network_connection", "segment", "model", "purpose",
                "address", "description", "location"]


def import_devices(rows: DataFrame, dialects=DIALECTS) -> DataFrame:
    """Network devices fanned out per location; later rows win on an equal final ID."""
    base = sheet_rows_of(rows, "Сетевые устройства")
    payload = device_payload()
    payload["_locs"] = C.split_clean_locations(ct("Расположение"))
    staged = base.select("catalog", "id", "row_id", "ord", *[c.alias(k) for k, c in payload.items()])
    parts = []
    if "v2" in dialects:
        firsts = (staged.groupBy("catalog", "id")
                  .agg(F.min_by(F.struct(*[c for c in staged.columns if c not in ("catalog", "id")]), "ord").alias("f"))
                  .select("catalog", "id", "f.*"))
        parts.append(fan_out(firsts, F.col("_locs")).withColumn("dialect", F.lit("v2")))
    if "v1" in dialects:
        parts.append(fan_out(staged, F.col("_locs")).withColumn("dialect", F.lit("v1")))
    fanned = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _last_by_entity(fanned, ["catalog", "dialect", "entity_id"], _DEVICE_COLS)


_COMPONENT_COLS = ["title", "description", "type", "network_connection", "segment", "location"]


def import_components(rows: DataFrame) -> DataFrame:
    """v1 entities of the components sheet: network devices, K8s namespaces and HPAs."""
    kind = F.try_element_at(C.literal_map(R.IMPORTED_COMPONENT_CLASSES), ct("Класс"))
    base = sheet_rows_of(rows, "Компоненты").withColumn("kind", kind).filter(F.col("kind").isNotNull())
    staged = base.select("catalog", "kind", "id", "row_id", "ord",
                         ct("Наименование").alias("title"), ct("Описание").alias("description"),
                         ct("Тип").alias("type"), C.split_ids(cell("Сети")).alias("network_connection"),
                         ci("Сегмент").alias("segment"), C.split_clean_locations(ct("Локация")).alias("_locs"))
    fanned = fan_out(staged, F.col("_locs"))
    return _last_by_entity(fanned, ["catalog", "kind", "entity_id"], _COMPONENT_COLS)


def overlay_devices(devices_v1: DataFrame, components: DataFrame) -> DataFrame:
    """v1 devices overlaid with component network devices; components win on equal ID."""
    d = devices_v1.select("catalog", "entity_id", F.lit("devices").alias("source"), F.lit(0).alias("_prio"),
                          *_DEVICE_COLS, "id", "row_id", "first_ord")
    c = (components.filter(F.col("kind") == "components.network")
         .select("catalog", "entity_id", F.lit("components").alias("source"), F.lit(1).alias("_prio"),
                 "title", C.null_str().alias("realization_type"), "type", "network_connection", "segment",
                 C.null_str().alias("model"), C.null_str().alias("purpose"), C.null_str().alias("address"),
                 "description", "location", "id", "row_id", "first_ord"))
    cols = ["source", *_DEVICE_COLS, "id", "row_id", "first_ord"]
    g = (d.unionByName(c).groupBy("catalog", "entity_id")
         .agg(F.max_by(F.struct(*cols), "_prio").alias("_w")))
    return g.select("catalog", "entity_id", *[F.col("_w." + k).alias(k) for k in cols])


# ---------------------------------------------------------------------------
# Security (KB) services
# ---------------------------------------------------------------------------

def import_kb_services(rows: DataFrame, dialects=DIALECTS) -> DataFrame:
    df = sheet_rows_of(rows, "Сервисы КБ")
    payload = {
        "title_v2": F.coalesce(ct("Название сервиса"), ct("Название")),
        "title_v1": F.coalesce(ct("Название сервиса"), ct("Название"), ct("Технология"), F.col("id")),
        "description": ct("Описание"), "status": ct("Статус"), "technology": ct("Технология"),
        "software_name": ct("Название ПО"), "tag": ct("Tag"),
        "network_connection": C.split_ids(cell("Подключенные сети")),
    }
    out = resolve_ids(df, ["catalog", "id"], payload, dialects)
    return (out.withColumn("title", F.when(F.col("dialect") == "v1", F.col("title_v1")).otherwise(F.col("title_v2")))
            .drop("title_v1", "title_v2"))


# ---------------------------------------------------------------------------
# Technical services
# ---------------------------------------------------------------------------

def classify(dialect: str, cls: Column | None = None, svc: Column | None = None,
             reservation: Column | None = None) -> Column:
    """Kind of a technical-service row by the ordered rules of the dialect.

    ``cls``, ``svc`` and ``reservation`` are the cleaned class, service type (falling
    back to the class) and reservation; by default columns of those names.
    """
    cls = F.col("cls") if cls is None else cls
    svc = F.col("svc") if svc is None else svc
    res = F.lower(F.col("reservation") if reservation is None else reservation)
    k = (F.when(svc.isin(*R.MONITORING_TYPES), F.lit("monitoring"))
         .when(svc.isin(*R.BACKUP_TYPES), F.lit("backup"))
         .when((cls == "Cluster") | F.coalesce(res.isin(*R.CLUSTER_RESERVATIONS), F.lit(False)), F.lit("cluster")))
    if dialect == "v1":
        for label, kind in R.V1_CLASS_KINDS.items():
            k = k.when(cls == label, F.lit(kind))
    return k.otherwise(F.lit("compute_service"))


def service_rows(rows: DataFrame, dialects=DIALECTS) -> DataFrame:
    """Technical-service rows with an ID, one per dialect, with kind and per-row fields."""
    base = sheet_rows_of(rows, "Тех. сервисы")
    cleaned = base.select("catalog", "id", "row_id", "ord", "file_ord", "sheet_ord", "row_ord", "file", "raw_sheet",
                          ct("Класс").alias("cls"), ct("Тип сервиса").alias("_svc_type"),
                          ct("Наименование").alias("title"), ct("Описание").alias("description"),
                          ct("Тип резервирования").alias("reservation"),
                          C.split_ids(field("service_networks")).alias("networks"),
                          C.split_clean_locations(ct("ЦОД")).alias("_explicit"))
    staged = (cleaned.withColumn("svc", F.coalesce("_svc_type", "cls"))
              .withColumn("locations", C.infer_locations(F.col("_explicit"), F.col("networks")))
              .withColumn("_k", F.array(*[F.struct(F.lit(d).alias("dialect"), classify(d).alias("kind"))
                                          for d in dialects]))
              .drop("_svc_type", "_explicit"))
    return (staged.select("*", F.explode("_k").alias("_kk"))
            .withColumn("dialect", F.col("_kk.dialect")).withColumn("kind", F.col("_kk.kind"))
            .drop("_k", "_kk"))


def merge_partial_services(svc_rows: DataFrame) -> DataFrame:
    """One service per (catalog, dialect, kind, id).

    Scalars come from the first row, even when null.  A single row keeps its networks
    as written; several rows give sorted distinct unions of networks and locations.
    The unions are built from exploded elements with ``collect_set``, so the state per
    service is bounded by its distinct values rather than by its row count.
    """
    keys = ["catalog", "dialect", "kind", "id"]
    elems = F.concat(F.transform("networks", lambda x: F.struct(F.lit("n").alias("f"), x.alias("v"))),
                     F.transform("locations", lambda x: F.struct(F.lit("l").alias("f"), x.alias("v"))))
    first = F.struct("title", "description", "svc", "reservation", "networks", "locations", "row_id")
    staged = svc_rows.select(*keys, "ord", first.alias("_first"), F.posexplode_outer(elems).alias("pos", "e"))
    g = staged.groupBy(*keys).agg(
        F.min_by("_first", "ord").alias("f"),
        F.min("ord").alias("first_ord"),
        F.sum(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1).otherwise(0)).alias("n_rows"),
        F.collect_set(F.when(F.col("e.f") == "n", F.col("e.v"))).alias("nets_u"),
        F.collect_set(F.when(F.col("e.f") == "l", F.col("e.v"))).alias("locs_u"))
    single = F.col("n_rows") == 1
    return g.select(*keys, F.col("f.row_id").alias("first_row_id"), "first_ord", "n_rows",
                    F.col("f.title").alias("title"), F.col("f.description").alias("description"),
                    F.col("f.svc").alias("svc"), F.col("f.reservation").alias("reservation"),
                    F.when(single, F.col("f.networks")).otherwise(F.array_sort("nets_u")).alias("networks"),
                    F.when(single, F.col("f.locations")).otherwise(F.array_sort("locs_u")).alias("locations"))


def import_tech_services(rows: DataFrame, dialects=DIALECTS) -> DataFrame:
    merged = merge_partial_services(service_rows(rows, dialects))
    kind = F.col("kind")
    return merged.select(
        "catalog", "dialect", "kind", "id", "title", "description",
        F.col("networks").alias("network_connection"), F.col("locations").alias("location"),
        F.when(kind.isin("compute_service", "cluster"), C.canonical_service_type(F.col("svc"))).alias("service_type"),
        F.when(kind == "cluster", F.col("reservation")).alias("reservation_type"),
        F.when(kind == "monitoring", F.col("reservation").isNotNull()).alias("ha"),
        "first_row_id", "first_ord", "n_rows")
