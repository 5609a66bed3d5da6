"""Prepares a corpus for training: one stage after the other over all documents.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps, with
their columns; its result is written and read back as the next stage's documents.  Texts
of unclear language go, one document stays of each group of near-copies, passages that
occur again and documents that hold benchmark items go, and the rest is encoded in pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackbook.llm import decontaminate, language, pieces, repeats, simhash
from rackbook.llm.common import broadcast_if_small, read, staged


def _apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with its columns named by position, so that none clashes with those a stage adds, and these names."""
    names = {c: f"document_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is told with a clear margin; all of them if no row names a language to learn."""
    rows, at = _apart(docs)
    dictionaries = language.fit(rows, text=at["text"], lang=at["lang"])
    if not dictionaries:
        return docs
    told = language.identify(rows, dictionaries, key=at["doc_id"], text=at["text"], extra=tuple(c for c in rows.columns if c != at["doc_id"]))
    return told.filter(~F.col("rejected")).select(rows.columns).toDF(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies, that with the smallest doc_id; repeated rows count as copies.

    Rows are told apart by doc_id and text, so different texts with one doc_id, or none, all count.
    """
    rows, at = _apart(docs)
    keyed = rows.withColumn("row_key", F.xxhash64(at["doc_id"], at["text"]))
    groups = (simhash.near_copies(keyed, key="row_key", text=at["text"], shingle_words=3, max_bits=2)
              .select("row_key", "component_id").distinct())
    doc_id = F.col(at["doc_id"])
    first = F.min(F.struct(doc_id.isNull(), doc_id, "row_key"))
    kept = staged(groups.join(keyed.select("row_key", doc_id), "row_key").groupBy("component_id").agg(first.alias("first"))
                  .select("first.row_key"), "kept-documents")
    return keyed.join(broadcast_if_small(kept), "row_key").dropDuplicates(["row_key"]).select(rows.columns).toDF(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 400 bytes that occur again; characters cut in half go too."""
    rows, at = _apart(docs)
    left = repeats.remove_repeats(rows, text=at["text"], width=400)
    kept = F.col("kept").cast("string")
    whole = F.when(F.is_valid_utf8(kept), kept).otherwise(F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit("")))
    text = F.when(F.size("spans") > 0, whole)
    return left.withColumn(at["text"], F.coalesce(text, at["text"])).withColumn(at["n_chars"], F.char_length(at["text"]).cast(
        docs.schema["n_chars"].dataType)).select(rows.columns).toDF(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.contaminated(docs.select("doc_id", "text"), read(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(broadcast_if_small(staged(leaks, "leaks")), "doc_id", "left_anti").select(docs.columns)


def in_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their piece ids and whether these decode to the text; earlier columns of these names go."""
    vocabulary = pieces.load()
    docs = docs.drop("piece_ids", "round_trip")
    rows, at = _apart(docs)
    # Stored between the steps, so that their Python workers do not run at the same time.
    coded = pieces.decode(staged(pieces.encode(rows, vocabulary, text=at["text"]), "encoded"), vocabulary)
    return coded.select(*rows.columns, "piece_ids", F.col("decoded").eqNullSafe(F.col(at["text"]))).toDF(*docs.columns, "piece_ids", "round_trip")


STAGES = [
    ("language_id", known_language),
    ("simhash_near_dedup", one_of_near_copies),
    ("suffix_array_dedup", without_repeats),
    ("benchmark_decontamination", without_benchmark),
    ("sentencepiece", in_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
