"""What an entity carries: services that fail with a site, and everything that names an ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackbook.functions import attrs as A


def outage_impact(datacenters: DataFrame, zones: DataFrame, regions: DataFrame, services: DataFrame) -> DataFrame:
    """Services that fail ('lost') or lose part of their locations ('degraded') with a data centre, zone or region.

    A data centre lies in its zone, and that in its region, as far as these exist.
    """
    chain = (datacenters.select("catalog", F.col("id").alias("dc"), F.col("availabilityzone").alias("az"))
             .join(zones.select("catalog", F.col("id").alias("az"), F.col("region").alias("in_region"), F.lit(True).alias("known")), ["catalog", "az"], "left")
             .join(regions.select("catalog", F.col("id").alias("in_region"), F.col("id").alias("region")), ["catalog", "in_region"], "left"))
    site = F.explode(F.array(F.struct(F.lit("dc").alias("level"), F.col("dc").alias("site_id")),
                             F.struct(F.lit("az").alias("level"), F.when(F.col("known"), F.col("az")).alias("site_id")),
                             F.struct(F.lit("region").alias("level"), F.col("region").alias("site_id")))).alias("s")
    sites = chain.select("catalog", F.col("dc").alias("location"), site).select("catalog", "location", "s.*").filter("site_id IS NOT NULL")
    places = F.array_distinct("location")
    stands = services.select("catalog", "kind", F.col("id").alias("service_id"), F.size(places).alias("n"), F.explode(places).alias("location"))
    return (stands.join(sites, ["catalog", "location"]).groupBy("catalog", "level", "site_id", "kind", "service_id")
            .agg(F.when(F.count("*") == F.max("n"), "lost").otherwise("degraded").alias("effect")))


#: In JSON text: attribute names, which match without a group, and text values with their quotes.
_TEXTS = r'"[^"\\]*+(?:\\.[^"\\]*+)*+":|("[^"\\]*+(?:\\.[^"\\]*+)*+")'


def where_used(entities: DataFrame) -> DataFrame:
    """Every use of an entity's ID as a text value of another entity, at any depth of its attributes, with the documents."""
    known = entities.select("catalog", "entity_id").dropna().distinct()
    attributes = F.explode(F.try_variant_get(A.parse("attrs"), "$", "map<string,variant>")).alias("attribute", "value")
    texts = F.filter(F.regexp_extract_all(F.to_json("value"), F.lit(_TEXTS), 1), lambda t: t != "")
    texts = F.from_json(F.concat(F.lit("["), F.array_join(texts, ","), F.lit("]")), "array<string>")
    users = entities.filter("namespace IS NOT NULL AND entity_id IS NOT NULL")
    uses = (users.select("catalog", F.col("namespace").alias("user_namespace"), F.col("entity_id").alias("user_id"), "file", attributes)
            .withColumn("entity_id", F.explode(F.array_distinct(texts))).filter("entity_id <> user_id"))
    return (uses.join(known, ["catalog", "entity_id"], "left_semi").groupBy("catalog", "entity_id", "user_namespace", "user_id", "attribute")
            .agg(F.array_sort(F.collect_set("file")).alias("files")))
