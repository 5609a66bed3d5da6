"""Near-copies of documents by 64-bit fingerprints that differ in few bits.

A fingerprint is the bitwise majority over the hashes of a text's word shingles.  Two
fingerprints at most ``max_bits`` apart meet halfway: every fingerprint is sent to all
variants within half that distance, so close fingerprints collide on a variant.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackbook.llm.common import staged
from rackbook.llm.components import connected

#: Shingles hashed at once, which bounds memory for very long texts.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Majority bits of the shingles' XXH64 (seed 42), as a signed 64-bit integer; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    ones, n = np.zeros(64, np.int64), max(1, len(words) - shingle_words + 1)
    for at in range(0, n, BLOCK):
        part = words[at:at + BLOCK + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [part]
        digests = b"".join([xxhash.xxh64_digest(b" ".join(s), 42) for s in shingles])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """(key, bits) for every row; a null text counts as empty."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = [fingerprint(t.as_py(), shingle_words) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(bits, pa.int64())], ["key", "bits"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "key long, bits long")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links between fingerprints that
    differ in at most ``max_bits`` (even) bits.  Equal fingerprints are one node, so a
    huge group of copies is a single row of the search.  A variant is shared by no more
    fingerprints than lie in its ball, and each links to the smallest of them.  Rows
    without words have fingerprint zero and link like any other; rows with a null key
    take part and get the smallest non-null key of their group.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = [sum(1 << b for b in bits) for r in range(max_bits // 2 + 1) for bits in combinations(range(64), r)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    rows = staged(fingerprints(docs, key, text, shingle_words), "fingerprints")
    nodes = staged(rows.groupBy("bits").agg(F.min("key").alias("low")), "nodes")
    variants = nodes.select("bits", F.explode(F.array(*map(F.lit, masks))).alias("mask")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("mask")).alias("variant"))
    met = variants.withColumn("first", F.min("bits").over(Window.partitionBy("variant"))).filter("first < bits")
    links = (met.select(F.col("bits").alias("a"), F.col("first").alias("b")).distinct()
             .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    roots = connected(links)
    grouped = nodes.join(roots, nodes.bits == roots.node, "left").select(
        "bits", "low", F.coalesce("root", "bits").alias("root"))
    least = grouped.groupBy("root").agg(F.min("low").alias("component_id"))
    named = grouped.join(least, "root").select("bits", "component_id")
    return rows.join(named, "bits").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
