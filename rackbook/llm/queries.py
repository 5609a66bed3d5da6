"""Corpus jobs as functions of (spark, folder of staged tables), each over its whole table."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rackbook.llm import bpe, decontaminate, divergence, language, neighbours, pages, pieces, quality, repeats, search, simhash, toxicity
from rackbook.llm.common import broadcast_if_small, held_out, read, staged


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the rows outside the held-out quarter."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", held_out("doc_id").alias("held_out"))
    dictionaries = language.fit(docs.filter(~F.col("held_out")), order=F.xxhash64("doc_id"))
    return language.identify(docs, dictionaries, extra=("held_out",))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word-shingle fingerprints differ in two bits or fewer."""
    return simhash.near_copies(read(spark, folder, "documents"), shingle_words=3, max_bits=2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with other values too."""
    return decontaminate.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled rows outside the held-out quarter."""
    docs = read(spark, folder, "documents").select("doc_id", "text", held_out("doc_id").alias("held_out"))
    labels = read(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    learned = docs.filter(~F.col("held_out")).join(broadcast_if_small(labels), "doc_id")
    return toxicity.score(docs, toxicity.fit(learned), extra=("held_out",))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives back the text."""
    vocabulary = pieces.load()
    docs = read(spark, folder, "documents").select("doc_id", "text", F.sha2("text", 256).alias("digest"))
    # Stored between the steps, so that their Python workers do not run at the same time.
    coded = staged(pieces.encode(docs, vocabulary).drop("text"), "piece-ids")
    return pieces.decode(coded, vocabulary).select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
        F.sha2("decoded", 256).eqNullSafe(F.col("digest")).alias("round_trip"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a scorer learned from the votes of rough rules."""
    docs = read(spark, folder, "documents")
    return quality.score(docs, quality.fit(docs))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract(read(spark, folder, "pages"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equally labelled vectors whose cosine is 0.93 or more."""
    return neighbours.near_duplicates(read(spark, folder, "embeddings"), min_cosine=0.93)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur again."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    bounds = F.col("spans")
    removed = F.aggregate(bounds, F.lit(0).cast("long"), lambda total, x: x - total)
    return repeats.remove_repeats(docs, width=400).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        (F.size(bounds) / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their words, and the words that mark each source."""
    return divergence.source_divergence(read(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    return search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and what they decode to, as digests."""
    def digest(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: sha256(np.asarray(x, "<u4").tobytes()).hexdigest())

    vocabulary = bpe.load()
    docs = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = bpe.decode(bpe.encode(docs, vocabulary).drop("text"), vocabulary)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.pandas_udf(digest, StringType())("token_ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
