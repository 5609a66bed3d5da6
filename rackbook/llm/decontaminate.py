"""Benchmark decontamination that also finds questions with changed values.

Numbers, names and units become typed placeholders, so a question asked again with other
values keeps its template.  Windows of template words are joined by hash; a document is
contaminated if it holds most windows of an item and fills its slots consistently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackbook.llm.common import broadcast_if_small, staged

#: Units of measure recognised after a number.
UNITS = ("mm|cm|m|km|inch|inches|feet|foot|miles?|mg|g|kg|tons?|pounds?|ml|l|litres?|liters?|ms|s|seconds?|min|"
         "minutes?|h|hours?|days?|weeks?|months?|years?|percent|cents?|dollars?|euros?|usd|eur|degrees?|mph")
NAME, UNIT = "\u0001", "\u0002"
SEPARATORS = rf"(?:[^\p{{L}}\p{{N}}.,{NAME}{UNIT}]|[.,](?![0-9])|(?<![0-9])[.,])+"


def words(text: Column) -> Column:
    """Lower-case words; names (capitalised within a sentence) and units start with a mark."""
    named = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;] )(\p{Lu}\p{Ll}+)", NAME + "$1")
    united = F.regexp_replace(F.lower(named), rf"(?<=[0-9]) ?({UNITS})(?![\p{{L}}\p{{N}}])", f" {UNIT}$1")
    return F.array_remove(F.split(united, SEPARATORS), "")


def _template(word: Column) -> Column:
    # Marks and digits sort before ":", letters after it.
    return F.when(word >= ":", word).when(word >= "0", "#").otherwise(F.substring(word, 1, 1))


def _typed(rows: DataFrame, key: str, text: str) -> DataFrame:
    """(key, words, plain, types): the words of each text, also without marks, and as template."""
    split = rows.filter(F.col(text).isNotNull()).select(F.col(key).alias("key"), words(F.col(text)).alias("words"))
    return split.withColumns({"plain": F.transform("words", lambda w: F.translate(w, NAME + UNIT, "")), "types": F.transform("words", _template)})


def _of_size(n: int, source: str) -> Column:
    """Every ``n`` words in a row: their position, the hash of what ``source`` holds for them, and the first and last if placeholders."""
    hashed = F.transform(source, lambda w, i: F.struct(
        i.alias("at"), F.xxhash64(w, *[F.get(source, i + k) for k in range(1, n)]).alias("hash"),
        *[F.when(F.get("words", i + k) < ":", F.get("words", i + k)).alias(name) for k, name in ((0, "slot"), (n - 1, "end"))]))
    return F.slice(hashed, 1, F.greatest(F.size("words") - n + 1, F.lit(0)))


def windows(rows: DataFrame, key: str, text: str, size: int, short: tuple[int, ...] = ()) -> DataFrame:
    """(key, at, hash, slot, end) per window of ``size`` template words, and per window of each of the ``short`` sizes.

    Short windows keep names, numbers and units as they are: their template would fit almost
    any text.  A text without enough words has no window, nor has null.
    """
    found = F.concat(_of_size(size, "types"), *(_of_size(n, "plain") for n in short))
    return _typed(rows, key, text).select("key", F.explode(found).alias("w")).select("key", "w.*")


def item_windows(benchmark: DataFrame, item: str, text: str, size: int) -> DataFrame:
    """The windows of each item with their number of words, ``length``; an item of fewer than ``size`` words is one window.

    Windows of placeholders alone would meet every row of every table of numbers, so they
    only count for items that have no others.
    """
    count = F.size("words")
    own = F.when(count >= size, _of_size(size, "types"))
    for n in range(1, size):
        own = own.when(count == n, _of_size(n, "plain"))
    items = (_typed(benchmark.filter(F.col(item).isNotNull()), item, text)
             .select("key", "types", F.least(count, F.lit(size)).alias("length"), own.alias("own")))
    wordy = F.filter("own", lambda w: F.exists(F.slice("types", w["at"] + 1, F.col("length")), lambda t: t >= ":"))
    return (items.withColumn("wordy", wordy).select("key", "length", F.explode(F.when(F.size("wordy") > 0, F.col("wordy")).otherwise(F.col("own"))).alias("w"))
            .select("key", "length", "w.*").distinct())


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item: str = "item_id", item_text: str = "text", window_words: int = 5,
                 min_covered: float = 0.8, min_consistent: float = 0.8) -> DataFrame:
    """(key, item, covered, consistent) for every document that holds a benchmark item.

    ``covered`` is the share of the item's template windows found anywhere in the
    document.  ``consistent`` is the share of the item's slot values that one occurrence
    always fills with the same value; 1 if it has no slots.  It is that of the best
    occurrence with ``min_covered`` of the windows; for an item in pieces, each window
    counts with the longest piece that holds it.  Clean documents give no row,
    nor do rows with a null key or text.  Repeated rows of a document or item count once.
    Items of fewer than ``window_words`` words are found where all their words stand unchanged.
    """
    items = staged(item_windows(benchmark, item, item_text, window_words).select(
        F.col("key").alias("item"), F.col("at").alias("item_at"), "hash", "length",
        F.col("slot").alias("item_slot"), F.col("end").alias("item_end")), "benchmark-windows")
    short = tuple(sorted(r.length for r in items.filter(F.col("length") < window_words).select("length").distinct().collect()))
    found = windows(docs.filter(F.col(key).isNotNull()), key, text, window_words, short)
    hits = staged(found.join(broadcast_if_small(items), "hash").select(
        "key", "item", "item_at", (F.col("at") - F.col("item_at")).alias("shift"), "slot", "item_slot", "end", "item_end"), "window-hits")
    sizes = broadcast_if_small(staged(items.groupBy("item").agg(F.countDistinct("item_at").alias("n")), "benchmark-sizes"))
    pair = F.array(F.struct("item_slot", "slot"), F.struct(F.col("item_end").alias("item_slot"), F.col("end").alias("slot")))
    occurrences = hits.groupBy("key", "item", "shift").agg(
        F.collect_set("item_at").alias("places"), F.array_distinct(F.flatten(F.collect_set(pair))).alias("filled"))
    # A slot filled with two values is in two pairs.
    names = F.transform(F.filter("filled", lambda x: x["item_slot"].isNotNull()), lambda x: x["item_slot"])
    slots = F.array_distinct("names")
    same = F.filter(slots, lambda slot: F.size(F.filter("names", lambda name: name == slot)) == 1)
    rated = occurrences.withColumn("names", names).join(sizes, "item").select(
        "key", "item", "n", "places", F.size("places").alias("held"),
        F.when(F.size(slots) > 0, F.size(same) / F.size(slots)).otherwise(1.0).alias("same"))
    whole = F.when(F.col("held") >= min_covered * F.col("n"), F.col("same"))
    windows_held = (rated.withColumn("whole", whole).withColumn("item_at", F.explode("places"))
                    .groupBy("key", "item", "n", "item_at").agg(F.max(F.struct("held", "same")).alias("best"), F.max("whole").alias("whole")))
    return (windows_held.groupBy("key", "item", "n").agg(
        (F.count("*") / F.col("n")).alias("covered"), F.greatest(F.avg("best.same"), F.max("whole")).alias("consistent"))
        .filter((F.col("covered") >= min_covered) & (F.col("consistent") >= min_consistent))
        .select(F.col("key").alias(key), F.col("item").alias(item), "covered", "consistent"))
