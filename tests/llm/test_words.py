"""Word statistics, ranked search and byte-pair encoding against plain computations."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rackbook.llm import bpe, divergence, search

LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def plain_divergence(docs, min_docs, top):
    """Every term of every pair on its own, in exact integers."""
    uses, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        lang, source, terms = lang or "", source or "", LETTERS.findall(lower(text or ""))
        uses[lang, source].update(terms)
        held[lang].update(set(terms))
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        terms = [t for t, n in held[lang].items() if n >= min_docs]

        def shares(of):
            n = {t: sum(uses[lang, s][t] for s in of) for t in terms}
            return {t: 1 + 10**9 * (n[t] + 2) // (sum(n.values()) + 2 * len(terms)) for t in terms}

        q, p = shares(sources), {s: shares([s]) for s in sources}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in terms), o.encode()) for o in sources - {s}]
            words = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode()) for t in terms if uses[lang, s][t] and p[s][t] > q[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(words)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(rows)}
    return out


# Made-up texts: few words, so that counts and differences tie.
TEXTS = ["The cat sat on the mat", "the dog! the DOG?", "", None, "кот и пёс, кот", "a1b a2b", "x " * 500, "the cat", "Straße ſ K"]


@pytest.mark.parametrize("cells", [1 << 21, 7])
def test_divergence_equals_plain_computation(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)  # the second time, terms fall into many blocks
    docs = [(TEXTS[(i * i + i // 7) % len(TEXTS)], ["en", "ru", None][i % 3], ["a", "b", None, "ж"][i // 3 % 4]) for i in range(90)]
    docs += [("only here", "de", "a"), (None, "fr", "a"), (None, "fr", "b")]
    rows = spark.createDataFrame(docs, "text string, lang string, source string").selectExpr("*", "1 AS n", "2 AS term")
    got = divergence.source_divergence(rows, min_docs=2, top_terms=3).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_divergence(docs, 2, 3)


def test_divergence_of_an_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_share_is_exact_for_large_counts():
    import numpy as np
    counts = [0, 5, 10**12, 9 * 10**14]
    assert divergence.share(np.array(counts), 10**15, 7).tolist() == [1 + 10**9 * (c + 2) // (10**15 + 14) for c in counts]


def plain_search(docs, items, k):
    bags = [(i, Counter(WORDS.findall(lower(t or "")))) for i, t in docs]
    bags = [(i, b) for i, b in bags if b]
    n, size = len(bags), sum(b.total() for _, b in bags)
    out = []
    for item, text in items:
        scores = []
        for i, b in bags:
            m = 50 + 50 * b.total() * n // size
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in bags) + 1))) * (10**9 * b[t] // (1000 * b[t] + 20 * m))
                    for t in set(WORDS.findall(lower(text or ""))))
            scores += [(-s, i)] if s > 0 and i is not None else []
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("settings_", [{}, {"SCORES": 5, "ITEM_BYTES": 30}])
def test_search_equals_plain_computation(spark, monkeypatch, settings_):
    for name, value in settings_.items():  # few scores at once, several blocks of items
        monkeypatch.setattr(search, name, value)
    docs = [(i, f"{TEXTS[i % 9] or ''} w{i % 5} cat cat{i % 2}" if i % 4 else TEXTS[i % 9]) for i in range(60)] + [(None, "the cat")]
    items = [(1, "The cat, the DOG"), (2, "cat w3"), (3, None), (4, "кот w1 w1"), (5, "unheard"), (6, "a a1b cat0")]
    got = search.search(spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "0 AS score", "0 AS rank"),
                        spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items, 7)


def test_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(none, items).collect() == []
    assert search.search(none.union(items), items.limit(0)).collect() == []


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder():
    vocabulary = bpe.load()
    return lambda texts: bpe.encode_texts(pa.array(texts, pa.string()), vocabulary).to_pylist()


SNIPPETS = st.one_of(st.text(max_size=12), st.sampled_from([
    " ", "  ", "\n", "\x1c", "\x85", "\u00a0", "'s", "'re", "'l", "'ll", " 's", "''", "don't", "<|endoftext|>", "<|endof", "text|>",
    "hello", " world", "aaaaaaa", "=" * 9, "\u0663", "\u00b2", "\ud55c\uad6d\uc5b4"]))


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.lists(SNIPPETS).map("".join)), cut=st.sampled_from([1 << 20, 7]))
def test_tokens_equal_those_of_the_tokenizers_library(tokenizer, encoder, texts, cut):
    with pytest.MonkeyPatch.context() as m:
        m.setattr(bpe, "CUT", cut)
        assert encoder(texts) == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_every_kind_of_character_is_cut_like_the_library(tokenizer, encoder):
    texts = ["".join(f"a{chr(c)}1{chr(c)} " for c in range(first, first + 64) if not 0xD800 <= c < 0xE000) for first in range(0, 0x110000, 64)]
    texts = [t for t in texts if t]
    for t, ids, other in zip(texts, encoder(texts), tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert ids == other.ids, t[:9]


def test_tokens_decode_to_the_text(spark):
    texts = ["", None, "One, two  three\n", "<|endoftext|> ends", "\U0001f600 ж", "ab" * 200_000, "same", "same"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    vocabulary = bpe.load()
    coded = bpe.encode(docs, vocabulary)
    rows = bpe.decode(coded, vocabulary, text="back").orderBy("doc_id").collect()
    assert [r["back"] for r in rows] == texts and {r["decoded"] for r in rows} == {"kept"}
    assert rows[0]["token_ids"] == [] and rows[1]["token_ids"] is None
    half = bpe.decode(spark.createDataFrame([(coded.filter("doc_id = 4").first()["token_ids"][:1],)], "token_ids array<int>"), vocabulary)
    assert half.first()["decoded"].endswith("�")
