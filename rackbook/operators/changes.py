"""What changed over time: versions of entities, catalog growth, saved workbooks, and what an import would change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rackbook.functions import attrs as A
from rackbook.operators.reconcile import kind_from_namespace

ENTITY = ["catalog", "namespace", "entity_id"]
DOCUMENT_ORDER = ["file_ord", "file", "ns_ord", "entity_ord", "entity_row_id"]


def snapshots(archive: DataFrame) -> DataFrame:
    """(catalog, loaded_at, place, next_at, last): every snapshot of each catalog in order, empty ones included."""
    of_catalog = Window.partitionBy("catalog")
    by_time = of_catalog.orderBy("loaded_at")
    return archive.select("catalog", "loaded_at").distinct().select(
        "catalog", "loaded_at", F.row_number().over(by_time).alias("place"), F.lead("loaded_at").over(by_time).alias("next_at"),
        (F.max("loaded_at").over(of_catalog) == F.col("loaded_at")).alias("last"))


def entity_history(archive: DataFrame) -> DataFrame:
    """Every version of every entity with the time from which and until which it was valid.

    A version lasts over consecutive snapshots with equal attributes.  If a snapshot holds an
    entity several times, its last document counts.
    """
    versions = (archive.filter(" AND ".join(f"{c} IS NOT NULL" for c in ENTITY)).groupBy(*ENTITY, "loaded_at")
                .agg(F.max_by("attrs", F.struct("file", "snapshot_row_id")).alias("attrs"))
                .join(snapshots(archive), ["catalog", "loaded_at"])
                .withColumn("content", F.coalesce(F.to_json(A.parse("attrs")), F.concat(F.lit("text:"), "attrs"))))
    by_time = Window.partitionBy(*ENTITY).orderBy("place")
    goes_on = (F.lag("place").over(by_time) == F.col("place") - 1) & F.lag("content").over(by_time).eqNullSafe(F.col("content"))
    return (versions.withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
            .withColumn("version", F.sum("new").over(by_time)).groupBy(*ENTITY, "version")
            .agg(F.min_by("attrs", "place").alias("attrs"), F.min("loaded_at").alias("valid_from"), F.max_by("next_at", "place").alias("valid_to"))
            .drop("version"))


def catalog_growth(archive: DataFrame) -> DataFrame:
    """Entities that each catalog gained and lost per week, between each snapshot and the one before it."""
    times = snapshots(archive)
    present = (archive.select(*ENTITY, "loaded_at").dropna().distinct().join(times, ["catalog", "loaded_at"]))
    by_time = Window.partitionBy(*ENTITY).orderBy("place")
    came = F.coalesce(F.lag("place").over(by_time) != F.col("place") - 1, F.lit(True)) & (F.col("place") > 1)
    went = F.coalesce(F.lead("place").over(by_time) != F.col("place") + 1, F.lit(True)) & ~F.col("last")
    turns = present.select("catalog", "place", came.cast("long").alias("came"), went.cast("long").alias("went"))
    none = F.lit(0).cast("long")
    changes = (turns.select("catalog", "place", F.col("came").alias("added"), none.alias("removed"))
               .unionByName(turns.select("catalog", (F.col("place") + 1).alias("place"), none.alias("added"), F.col("went").alias("removed")))
               .groupBy("catalog", "place").agg(F.sum("added").alias("added"), F.sum("removed").alias("removed")))
    return (times.filter("place > 1").join(changes, ["catalog", "place"], "left")
            .groupBy("catalog", F.date_trunc("week", "loaded_at").cast("date").alias("week"))
            .agg(F.coalesce(F.sum("added"), F.lit(0)).alias("n_added"), F.coalesce(F.sum("removed"), F.lit(0)).alias("n_removed")))


def workbook_freshness(files: DataFrame, saves: DataFrame, requests: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Days since each workbook was saved, and whether its sheets differ from those last imported.

    An edit that was taken back is no change.  ``as_of`` is the time to count from, by
    default that of the latest save of all.
    """
    now = files.agg(F.max("modified_at").alias("now")) if as_of is None else files.sparkSession.range(1).select(as_of.alias("now"))
    imports = (requests.filter("action = 'import'").select("catalog", F.explode(F.array_distinct("targets")).alias("path"), "requested_at")
               .groupBy("catalog", "path").agg(F.max("requested_at").alias("last_import_at")))
    known = files.join(F.broadcast(now)).join(imports, ["catalog", "path"], "left")
    contents = saves.groupBy("file_id", "saved_at").agg(F.array_sort(F.collect_set(F.struct("sheet", "content_hash"))).alias("content"))
    seen = F.col("saved_at") <= F.col("last_import_at")
    changed = (contents.join(known.select("file_id", "last_import_at"), "file_id").groupBy("file_id")
               .agg(F.max_by("content", "saved_at").alias("newest"), F.max_by("content", F.when(seen, F.col("saved_at"))).alias("imported"))
               .select("file_id", (~F.col("newest").eqNullSafe(F.col("imported"))).alias("changed")))
    days = F.timestamp_diff("DAY", F.col("modified_at"), F.col("now"))
    return known.join(changed, "file_id", "left").select(
        "file_id", "catalog", "path", days.alias("days_since_save"), "last_import_at",
        F.when(F.col("last_import_at").isNotNull(), F.col("changed")).alias("sheets_changed"))


def attribute_texts(attrs: Column | str, ordered: bool = True) -> Column:
    """Each top-level attribute as JSON text with sorted keys; those that are null are left out.

    Unless ``ordered``, lists with the same items give the same text.
    """
    def text(_, v: Column) -> Column:
        items = F.array_sort(F.transform(F.try_variant_get(v, "$", "array<variant>"), lambda x: F.to_json(x)))
        return F.to_json(v) if ordered else F.coalesce(F.to_json(items), F.to_json(v))

    values = F.transform_values(F.try_variant_get(A.parse(attrs), "$", "map<string,variant>"), text)
    known = F.map_filter(values, lambda _, v: v.isNotNull() & (v != "null"))
    return F.coalesce(known, F.create_map().cast("map<string,string>"))


def last_copies(entities: DataFrame, *order: str) -> DataFrame:
    """(catalog, kind, entity_id, attrs): each entity of a known kind as its last copy in ``order`` has it."""
    return (entities.filter("entity_id IS NOT NULL").withColumn("kind", kind_from_namespace(F.col("namespace"))).filter("kind IS NOT NULL")
            .groupBy("catalog", "kind", "entity_id").agg(F.max_by("attrs", F.struct(*order)).alias("attrs")))


def import_preview(imported: DataFrame, entities: DataFrame) -> DataFrame:
    """What an import (catalog, dialect, kind, entity_id, attrs) would create, change or delete in ``entities``.

    An import replaces all documents of its catalog, so entities that it doesn't write are
    deleted; a catalog without imported entities keeps its documents.
    """
    key = ["catalog", "dialect", "kind", "entity_id"]
    new = imported.groupBy(*key).agg(F.first("attrs").alias("attrs"), F.lit(True).alias("is_new"))
    old = (last_copies(entities, *DOCUMENT_ORDER).select("catalog", "kind", "entity_id", F.col("attrs").alias("old_attrs"), F.lit(True).alias("is_old"))
           .join(imported.select("catalog", "dialect").distinct(), "catalog"))
    both = (new.join(old, key, "full_outer")
            .withColumns({"a": attribute_texts("old_attrs"), "b": attribute_texts("attrs")}))
    differing = F.array_sort(F.filter(F.array_union(F.map_keys("a"), F.map_keys("b")), lambda k: ~F.try_element_at("a", k).eqNullSafe(F.try_element_at("b", k))))
    in_both = F.col("is_old") & F.col("is_new")
    changed = F.when(in_both, differing).otherwise(F.array().cast("array<string>"))
    change = (F.when(F.col("is_old").isNull(), "create").when(F.col("is_new").isNull(), "delete")
              .when(F.size("changed") > 0, "update").otherwise("same"))
    return both.withColumn("changed", changed).select(*key, change.alias("change"), "changed")


def merge_edits(archive: DataFrame, entities: DataFrame, imported: DataFrame, written: dict[str, tuple[str, ...]]) -> DataFrame:
    """Entities with the edits of both sides since the newest snapshot: documents edited by hand, and workbooks.

    Attributes merge one by one.  A value that only one side changed is taken from there; if
    both changed it differently, the one set by hand stays and its name is listed in
    ``conflicts``.  ``written`` names the attributes of each kind that an import can write;
    others are left as they are in the documents.  Catalogs without a snapshot or without
    imported entities have no rows, nor have entities with neither an attribute nor a conflict.
    """
    key = ["catalog", "kind", "entity_id"]
    newest = (archive.groupBy("catalog").agg(F.max("loaded_at").alias("loaded_at"))
              .join(imported.select("catalog").distinct(), "catalog", "left_semi"))
    versions = {"base": last_copies(archive.join(newest, ["catalog", "loaded_at"]), "file", "snapshot_row_id"),
                "hand": last_copies(entities, *DOCUMENT_ORDER).join(newest, "catalog", "left_semi"),
                "book": imported.groupBy(*key).agg(F.first("attrs").alias("attrs")).join(newest, "catalog", "left_semi")}
    base, hand, book = (v.filter(F.col("kind").isin(*written)).select(*key, attribute_texts("attrs").alias(name)) for name, v in versions.items())
    of_kind = F.create_map(*(F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)) for item in written.items() for x in item))
    none = F.create_map().cast("map<string,string>")
    all_three = (base.join(hand, key, "full_outer").join(book, key, "full_outer").withColumn("written", of_kind[F.col("kind")])
                 .withColumns({name: F.coalesce(name, none) for name in versions}))

    def merged(name: Column) -> Column:
        old, ours, theirs = (F.try_element_at(v, name) for v in versions)
        by_hand = ~F.array_contains("written", name) | ours.eqNullSafe(theirs) | theirs.eqNullSafe(old)
        untouched = ours.eqNullSafe(old)
        return F.struct(name.alias("name"), F.when(~by_hand & untouched, theirs).otherwise(ours).alias("value"),
                        (~by_hand & ~untouched).alias("conflict"))

    def member(m: Column) -> Column:  # the name is quoted as JSON by writing an object {name: 0}
        quoted = F.to_json(F.create_map(m["name"], F.lit(0)))
        return F.concat(F.substring(quoted, F.lit(2), F.char_length(quoted) - 3), m["value"])

    names = F.array_sort(F.array_distinct(F.flatten(F.array(*(F.map_keys(v) for v in versions)))))
    return (all_three.withColumn("merged", F.transform(names, merged))
            .select(*key, F.transform(F.filter("merged", lambda m: m["value"].isNotNull()), member).alias("members"),
                    F.transform(F.filter("merged", lambda m: m["conflict"]), lambda m: m["name"]).alias("conflicts"))
            .filter((F.size("members") > 0) | (F.size("conflicts") > 0))
            .select(*key, F.concat(F.lit("{"), F.array_join("members", ","), F.lit("}")).alias("attrs"), "conflicts"))
