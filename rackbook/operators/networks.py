"""Address ranges of networks: which overlap, and which hold the addresses of devices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
ADDRESS = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"


def address_number(text: Column) -> Column:
    """The IPv4 address at the start of ``text`` as a number."""
    parts = [F.regexp_extract(text, ADDRESS, i + 1).cast("long") * (1 << 8 * (3 - i)) for i in range(4)]
    return parts[0] + parts[1] + parts[2] + parts[3]


def address_ranges(networks: DataFrame) -> DataFrame:
    """(catalog, vrf, id, ipnetwork, bits, prefix) of networks with a range; ``prefix`` is its first ``bits`` bits."""
    bits = F.regexp_extract("ipnetwork", "/([0-9]+)", 1).cast("int")
    return (networks.filter(F.col("ipnetwork").rlike(ADDRESS + r"/(3[0-2]|[12]?[0-9])\z"))
            .select("catalog", "vrf", "id", "ipnetwork", bits.alias("bits"), address_number(F.col("ipnetwork")).alias("address"))
            .selectExpr("catalog", "vrf", "id", "ipnetwork", "bits", "shiftright(address, 32 - bits) AS prefix"))


def overlapping_networks(networks: DataFrame) -> DataFrame:
    """Each two networks of a catalog and VRF whose ranges share an address.

    Of two such ranges one holds the other.  So a range only meets the ranges that equal one
    of its own shorter prefixes, of the lengths that its VRF uses: at most 33 keys a range.
    """
    ranges = address_ranges(networks)
    lengths = ranges.groupBy("catalog", "vrf").agg(F.collect_set("bits").alias("lengths"))
    inner = (ranges.alias("r").join(lengths.alias("l"), (F.col("r.catalog") == F.col("l.catalog")) & F.col("r.vrf").eqNullSafe(F.col("l.vrf")))
             .select("r.*", F.explode("lengths").alias("outer_bits")).filter("outer_bits <= bits")
             .selectExpr("catalog", "vrf", "id", "ipnetwork", "bits", "outer_bits", "shiftright(prefix, bits - outer_bits) AS outer_prefix"))
    i, o = inner.alias("i"), ranges.alias("o")
    same = ((F.col("i.catalog") == F.col("o.catalog")) & F.col("i.vrf").eqNullSafe(F.col("o.vrf"))
            & (F.col("outer_bits") == F.col("o.bits")) & (F.col("outer_prefix") == F.col("o.prefix")))
    # Equal ranges hold each other: they count once.
    once = (F.col("i.bits") > F.col("o.bits")) & (F.col("i.id") != F.col("o.id")) | (F.col("i.id") < F.col("o.id"))
    a, b = F.struct("i.id", "i.ipnetwork"), F.struct("o.id", "o.ipnetwork")
    return (i.join(o, same & once).select("i.catalog", "i.vrf", F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
            .select("catalog", "vrf", F.col("a.id").alias("network_a"), F.col("b.id").alias("network_b"),
                    F.col("a.ipnetwork").alias("range_a"), F.col("b.ipnetwork").alias("range_b")))


def locate_device_addresses(devices: DataFrame, networks: DataFrame) -> DataFrame:
    """For each device with an address, the narrowest networks of its catalog that hold it.

    ``status`` is 'connected' if the device is connected to a network that holds its
    address, 'elsewhere' if only others do, 'unknown' if none does, 'invalid' for other text.
    """
    valid = F.col("address").rlike(ADDRESS + r"\z")
    known = devices.filter(F.col("address").isNotNull()).select(
        "catalog", "entity_id", "address", "network_connection", F.when(valid, address_number(F.col("address"))).alias("number"))
    ranges = address_ranges(networks)
    lengths = ranges.groupBy("catalog").agg(F.collect_set("bits").alias("lengths"))
    held = (known.filter("number IS NOT NULL").join(lengths, "catalog").withColumn("bits", F.explode("lengths"))
            .withColumn("prefix", F.expr("shiftright(number, 32 - bits)"))
            .join(ranges.select("catalog", "bits", "prefix", "id"), ["catalog", "bits", "prefix"])
            .groupBy("catalog", "entity_id", "bits")
            .agg(F.array_sort(F.collect_set("id")).alias("ids"), F.bool_or(F.array_contains("network_connection", F.col("id"))).alias("connected"))
            .groupBy("catalog", "entity_id").agg(F.max_by("ids", "bits").alias("networks"), F.bool_or("connected").alias("connected")))
    status = (F.when(F.col("number").isNull(), "invalid").when(F.col("connected"), "connected")
              .when(F.col("networks").isNotNull(), "elsewhere").otherwise("unknown"))
    return known.join(held, ["catalog", "entity_id"], "left").select(
        "catalog", "entity_id", "address", F.coalesce("networks", F.array().cast("array<string>")).alias("networks"), status.alias("status"))
