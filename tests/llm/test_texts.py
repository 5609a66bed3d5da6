"""Operators on texts against brute-force versions, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rackbook.llm import chat, common, decontaminate, language, pieces, quality, queries, repeats, simhash, toxicity

DOCS = "doc_id long, text string, extra string"


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def passages(seed: int = 1, n: int = 60) -> list[tuple]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgé ", k=rng.randint(2, 7))) for _ in range(400)]
    text = lambda k: " ".join(rng.choices(words, k=k))  # noise around shared passages
    shared = [text(90) for _ in range(4)]
    docs = [(i, text(rng.randint(0, 80)) + rng.choice(shared)[rng.randint(0, 40):] + text(rng.randint(0, 60)), "x") for i in range(n)]
    return docs + [docs[0], docs[1], (n, None, None), (n + 1, "", "y"), (n + 2, "z" * 3000, "y")]


def test_language_is_learned_and_unclear_texts_are_rejected(spark):
    rng = random.Random(3)
    speak = {"aa": ["lorem", "ipsum", "dolor"], "bb": ["uno", "dos", "tres", "cuatro"]}
    docs = [(i, " ".join(rng.choices(speak[k], k=40)), k) for i in range(60) for k in speak]
    df = spark.createDataFrame(docs + [(900, None, "aa"), (901, "12 34 !!", None), (902, "", "bb")], "doc_id long, text string, lang string")
    found = language.identify(df, language.fit(df), extra=("lang",)).collect()
    assert all(r.lang_pred == r.lang and not r.rejected and 0 <= r.score <= 1 for r in found if r.doc_id < 900)
    assert all((r.lang_pred, r.score, r.rejected) == ("und", 0.0, True) for r in found if r.doc_id >= 900)
    assert {r.lang_pred for r in language.identify(df, language.fit(df.limit(0))).collect()} == {"und"}


def test_language_of_very_long_texts_is_clear(spark):
    rng = random.Random(4)
    speak = {k: ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(2000)] for k, letters in (("aa", "abcdefgh"), ("bb", "efghijkl"))}
    df = spark.createDataFrame([(i, " ".join(rng.choices(speak[k], k=150)), k) for i in range(60) for k in speak], "doc_id long, text string, lang string")
    long = spark.createDataFrame([(i, " ".join(rng.choices(speak[k], k=600_000)), k) for i, k in enumerate(speak)], df.schema)
    assert all(r.lang_pred == r.lang and not r.rejected for r in language.identify(long, language.fit(df), extra=("lang",)).collect())


def test_fingerprints_group_as_in_brute_force(spark):
    rng = random.Random(5)
    docs = []
    for i in range(40):
        words = [str(rng.random()) for _ in range(300)]
        for k in range(3):
            docs.append((len(docs), " ".join(words[:300 - k]), "x"))
    docs += [(500, None, ""), (501, " \t", ""), (0, docs[0][1], "again")]
    got = simhash.near_copies(spark.createDataFrame(docs, DOCS)).collect()
    bits, root = {r.doc_id: int(r.fingerprint, 16) for r in got}, {r.doc_id: r.doc_id for r in got}
    for _ in root:
        for a in root:
            root[a] = min(root[b] for b in root if (bits[a] ^ bits[b]).bit_count() <= 2)
    assert len(got) == len(docs) and all(r.component_id == root[r.doc_id] for r in got)
    assert bits[500] == bits[501] == 0


def test_repeated_passages_go_as_in_brute_force(spark, monkeypatch):
    docs, width = passages(), 400
    data = [(t or "").encode() for _, t, _ in docs]
    seen = Counter(b[p:p + width] for b in data for p in range(len(b) - width + 1))
    expected = Counter()
    for (key, _, extra), b in zip(docs, data):
        gone = {q for p in range(len(b) - width + 1) if seen[b[p:p + width]] > 1 for q in range(p, p + width)}
        expected[key, extra, bytes(c for q, c in enumerate(b) if q not in gone)] += 1
    df = spark.createDataFrame(docs, DOCS)
    for full_class in (repeats.FULL_CLASS, 1):
        monkeypatch.setattr(repeats, "FULL_CLASS", full_class)
        kept = repeats.remove_repeats(df).select("doc_id", "extra", "kept").collect()
        assert Counter((r.doc_id, r.extra, bytes(r.kept)) for r in kept) == expected
    assert repeats.remove_repeats(df.limit(0)).count() == 0


def test_texts_that_share_a_line_only_are_not_compared_window_by_window(spark, monkeypatch):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))  # noise around one common line
    line, rows, store = text(150), {}, repeats.staged

    def staged(df, name):
        out = store(df, name)
        rows[name] = out.count()
        return out

    monkeypatch.setattr(repeats, "staged", staged)
    monkeypatch.setattr(repeats, "FULL_CLASS", 1)
    df = spark.createDataFrame([(i, text(500) + line + text(500), "") for i in range(30)], DOCS)
    assert all(r.spans == [] for r in repeats.remove_repeats(df).collect())
    assert 0 < rows["window-groups"] < 30 * 40 and rows["single-windows"] == 0


def test_windows_of_one_text_at_a_time_are_python_objects():
    found = [{"first": 400 * i, "ranges": list(range(600))} for i in range(40)]
    kind = pa.list_(pa.struct([("first", pa.int64()), ("ranges", pa.list_(pa.int32()))]))
    batch = pa.RecordBatch.from_arrays([pa.array(range(100)), pa.array([found] * 100, kind)], ["row", "found"])
    tracemalloc.start()
    out = list(repeats._spans(iter([batch]), 400))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert out[0].column("gone_").to_pylist() == [[0, 39 * 400 + 599 + 399]] * 100
    assert most < 16 << 20  # all texts at once take over 80 MB


def test_merging_runs_keeps_order_and_shared_prefixes():
    rng = random.Random(7)
    runs = [Counter(bytes(rng.choices(b"ab", k=8)) for _ in range(rng.randint(1, 40))) for _ in range(5)]
    out = list(repeats.merged([repeats.read_run(*repeats.front_coded(r, 8), 8) for r in runs]))
    assert [s for s, _, _ in out] == sorted(s for r in runs for s in r)
    for (a, _, _), (b, shared, _) in zip(out, out[1:]):
        assert shared == len(os.path.commonprefix([a, b]))


def test_chats_come_back_from_their_formatted_text(spark):
    # Control strings inside texts and roles, some already escaped.
    hard = ["</s>", "</s\\>", "a</s><s>user\nb", "</s\\+>", "</s+>", "\n", "", "plain", "</s", ">"]
    rows = [(c, t, role, text) for c, text in enumerate(hard) for t, role in enumerate(["user", "assistant", "a\nb</s>", None])]
    rows += [(99, 0, "assistant", None), (99, 0, "assistant", "x"), (None, None, "assistant", "y")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = chat.format_conversations(df)
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in chats.select("conv_id", chat.parsed(F.col("formatted")).alias("turns")).collect()}
    for c, text in enumerate(hard):
        assert back[c] == [(role or "", text) for role in ["user", "assistant", "a\nb</s>", None]]
    assert back[99] == [("assistant", ""), ("assistant", "x")] and back[None] == [("assistant", "y")]
    for r in chat.digests(chats).filter("conv_id < 50").collect():
        assert r.loss_sha256 == hashlib.sha256(hard[r.conv_id].encode()).hexdigest() and r.loss_chars == len(hard[r.conv_id])


def test_benchmark_questions_are_found_with_other_values(spark):
    item = "A train leaves for Oslo at 9 and runs 120 km before it meets one that left Oslo with 45 people after 120 minutes."
    other = item.replace("Oslo", "Rome").replace("120", "300").replace("45", "7").replace("9", "11")
    mixed = item.replace("for Oslo", "for Rome").replace("120 minutes", "30 minutes")
    docs = [(1, f"Well. {item} So.", ""), (2, f"Now {other}", ""), (3, mixed, ""), (4, "A train leaves for Oslo at 9 and stops.", ""),
            (5, None, ""), (6, "", ""), (7, "ab cd", ""), (1, f"Well. {item} So.", "")]
    bench = spark.createDataFrame([(10, item), (11, None), (12, "ab cd"), (10, item)], "item_id long, text string")
    found = decontaminate.contaminated(spark.createDataFrame(docs, DOCS), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 10), (2, 10), (7, 12)]


def test_benchmark_sums_are_found_beside_number_tables(spark):
    item = "Add the sides of the shape: 12 + 12 + 12 + 12 + 12 = 60 and name it."
    table = " ".join(str(n) for n in range(100, 160))
    docs = [(1, f"{table}. {item} {table}", ""), (2, table, ""), (3, item.replace("shape: 12 + 12", "shape: 7 + 8"), "")]
    found = decontaminate.contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(10, item)], "item_id long, text string"))
    assert [(r.doc_id, r.covered, r.consistent) for r in found.collect()] == [(1, 1.0, 1.0)]


def test_short_items_are_found_inside_documents(spark):
    bench = spark.createDataFrame([(1, "Who is Ann?"), (2, "7 km"), (3, "1 2 3 4 5 6"), (4, "?")], "item_id long, text string")
    docs = [(1, "They asked: who is Ann? Nobody knew, after 7 km of road.", ""), (2, "Who is Bob? After 8 km", ""), (3, "10 20 30 40 50 60", ""),
            (4, "who is", ""), (5, "Ann is who 7", ""), (6, None, ""), (7, "who is ann", "")]
    found = decontaminate.contaminated(spark.createDataFrame(docs, DOCS), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (1, 2), (3, 3), (7, 1)]


def test_tables_of_numbers_meet_no_item_that_has_words(spark):
    bench = spark.createDataFrame([(1, "Sort the list 5 3 8 1 9 2 7 in rising order please")], "item_id long, text string")
    found = decontaminate.item_windows(bench, "item_id", "text", 5)
    numbers = spark.createDataFrame([(1, " ".join(map(str, range(1000))))], "doc_id long, text string")
    # Three of the ten windows hold numbers alone.
    assert found.count() == 7 and decontaminate.windows(numbers, "doc_id", "text", 5).join(found, "hash").count() == 0


def test_toxic_words_are_learned_in_new_forms(spark):
    rng = random.Random(9)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
    text = lambda bad: " ".join(rng.choices(plain, k=40) + ["zorkx" + rng.choice("abcdef") for _ in range(8 * bad)])  # made-up slur
    df = spark.createDataFrame([(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(300)], "doc_id long, text string, toxic int")
    ratios = toxicity.fit(df.filter("doc_id < 200"))
    tests = df.filter("doc_id >= 200").select("doc_id", "text", "toxic").unionByName(
        spark.createDataFrame([(900, None, 0), (901, "", 0), (902, "12", 0)], df.schema))
    assert all(r.predicted == r.toxic and 0 <= r.score <= 1 for r in toxicity.score(tests, ratios, extra=("toxic",)).collect())
    assert toxicity.fit(df.limit(0)) == {}


def test_rare_toxic_words_are_learned_in_a_large_corpus(spark):
    # Made-up slurs; the second is in 6 of 8,000 toxic documents.
    rows = [(i, f"some words here {'zorkx' if i % 2 else 'again'} {'quvvy' if i % 2 and i < 12 else 'there'}", i % 2) for i in range(16_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tests = spark.createDataFrame([(1, "quvvy there"), (2, "some words there")], "doc_id long, text string")
    assert {r.doc_id: r.predicted for r in toxicity.score(tests, toxicity.fit(df)).collect()} == {1: 1, 2: 0}


def test_pieces_have_the_best_score_and_decode_to_the_text(spark):
    vocabulary = pieces.load()
    encoder, known = pieces.Encoder(vocabulary), {s: i for i, s in enumerate(vocabulary.spelled) if len(s) > 0 and i > 258}

    def best(word: bytes) -> float:
        score = [0.0] + [float("-inf")] * len(word)
        for e in range(1, len(word) + 1):
            score[e] = max((score[s] + vocabulary.scores[known[word[s:e]]] for s in range(e) if word[s:e] in known), default=float("-inf"))
        return score[-1]

    for word in ["hello", "international", "xqzzy", "straße"]:
        ids = encoder([word])[0]
        assert sum(vocabulary.scores[i] for i in ids) == pytest.approx(best(f" {word}".encode()))
    texts = ["  two  spaces ", "line\nbreak\n", "▁ marker ▁▁", "😀 \u0000 ünï", "", None, "x" * 5000, " "]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, piece_ids string")
    back = pieces.decode(pieces.encode(df, vocabulary), vocabulary).collect()
    assert [r.decoded for r in sorted(back)] == texts


def test_slices_bound_the_elements_of_lists():
    ids = [[1, 2, 3], None, [], [4] * 7, [5], [6, 7]]
    batch = pa.RecordBatch.from_arrays([pa.array(ids, pa.list_(pa.int32()))], ["piece_ids"])
    slices = [s.column(0).to_pylist() for s in common.in_slices(batch, "piece_ids", 4)]
    assert sum(slices, []) == ids
    assert len(slices) == 3 and all(sum(len(x or []) for x in s[1:]) < 4 for s in slices)  # beside its first row


def test_copies_count_once_in_quality_weights_at_any_size(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["plain", "words", "of", "prose", "12#$", "LOUD", "!!"], k=40)) for _ in range(40)]  # made-up texts
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts[:1] * 60)], "doc_id long, text string")
    assert np.allclose(quality.fit(df, sample_docs=100), quality.fit(df, sample_docs=99.99), atol=1e-6)


def test_quality_tells_junk_from_prose(spark, medium):
    docs, labels = queries.read(spark, medium, "documents"), queries.read(spark, medium, "labels")
    told = queries.document_quality(spark, medium).join(labels, "doc_id").collect()
    good = [r.keep for r in told if r.quality == 1]
    assert sum(good) / len(good) > 0.98 and sum(r.keep == bool(r.quality) for r in told) / len(told) > 0.88
    odd = spark.createDataFrame([(1, None, ""), (2, "", ""), (3, "a", "")], DOCS)
    assert {r.doc_id: r.score for r in quality.score(odd, quality.fit(docs.limit(0))).collect()} == {1: 0.0, 2: 0.0, 3: 0.5}


def test_toxicity_scores_do_not_depend_on_the_size_of_the_model(spark, monkeypatch):
    # Made-up texts; "grumph" and its inflections stand for toxic words.
    texts = [(i, f"a quiet note {i % 7} on gardens " + ("you grumph" + "ed" * (i % 2) if i % 3 == 0 else "and trees"), int(i % 3 == 0)) for i in range(90)]
    docs = spark.createDataFrame([*texts, (90, None, None), (91, "", None), (92, "GRUMPHING", None)], "doc_id long, text string, toxic int")
    learned = toxicity.fit(docs)
    at_once = {r.doc_id: (round(r.score, 9), r.predicted) for r in toxicity.score(docs, learned).collect()}
    monkeypatch.setattr(common, "BROADCAST_BYTES", 0)
    assert {r.doc_id: (round(r.score, 9), r.predicted) for r in toxicity.score(docs, learned).collect()} == at_once
    assert all(at_once[i][1] == y for i, _, y in texts) and at_once[90] == at_once[91] == (0, 0) and at_once[92][0] > 0
