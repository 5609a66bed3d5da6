"""The corpus pipeline: texts cut within characters, and all stages over the odd tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from rackbook.llm.common import read, staged


def test_characters_cut_by_a_removed_passage_go(spark):
    # Made-up noise; é and è share their first byte, so the common passage ends within them.
    common = "".join(random.Random(5).choices("abcdefgh ", k=450))
    docs = spark.createDataFrame([(1, common + "é one", 0), (2, common + "è two", 0), (3, "� alone", 0), (4, None, 0)],
                                 "doc_id long, text string, n_chars int")
    left = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert left == {1: (" one", 4), 2: (" two", 4), 3: ("� alone", 7), 4: (None, None)}


def test_each_group_of_near_copies_keeps_a_document(spark):
    # Made-up noise; doc_id 3 stands for two texts and two rows have none.
    text = [" ".join(random.Random(i).choices("abcdefghijklmnop", k=200)) for i in range(5)]
    rows = [(1, text[0]), (2, text[0]), (2, text[0]), (3, text[1]), (3, text[2]), (None, text[3]), (None, text[4]), (4, text[4])]
    left = corpus_pipeline.one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {tuple(r) for r in left} == {(1, text[0]), (3, text[1]), (3, text[2]), (None, text[3]), (4, text[4])} and len(left) == 5


def test_all_stages_run_over_odd_tables(spark, odd):
    docs = read(spark, odd, "documents")
    out = corpus_pipeline.run(spark, odd)
    rows = out.collect()
    assert out.columns == [*docs.columns, "piece_ids", "round_trip"]
    assert rows and all(r.round_trip for r in rows)
    assert len({r.doc_id for r in rows}) == len(rows)


def test_columns_of_any_name_pass_through_and_unlabelled_texts_stay(spark, odd):
    own = ["score", "rejected", "lang_pred", "text_", "kept", "spans", "found", "row_", "bytes_", "row_key", "decoded", "document_0"]
    docs = read(spark, odd, "documents").filter("doc_id < 40").withColumns({c: F.concat(F.lit(c), "doc_id") for c in own})
    docs = docs.withColumn("lang", F.lit(None).cast("string"))
    for _, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, odd), "stage")
    rows = docs.collect()
    assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in own)
