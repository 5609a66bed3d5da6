"""Quality scores learned from weak labels.

Several rough rules vote on each text.  Expectation-maximisation over all votes estimates
how accurate each rule is, without any true label; the resulting probabilities are the
labels from which a linear scorer over hashed features is trained.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackbook.llm.common import staged

GOOD, BAD, SILENT = "g", "b", "-"


def _vote(value: float, good: float, bad: float) -> str:
    """A vote on ``value``: good up to ``good``, bad from ``bad``, silent between."""
    return GOOD if value <= good else BAD if value >= bad else SILENT


def votes(text: str | None) -> str:
    """One letter per rule: symbols, capitals, digits, repeated phrases, repeated lines, word length, few short words.

    A text without words gets only bad votes.
    """
    words = text.split() if text else []
    if not words:
        return BAD * 7
    n, lines = len(words), [x for x in text.split("\n") if x.strip()]
    letters = sum(map(str.isalpha, text)) or 1
    phrases = list(zip(words, words[1:], words[2:]))
    mean = sum(map(len, words)) / n
    return "".join([
        _vote(sum(map(text.count, "#$%&*|!<>{}=\\^~")) / len(text), 0.01, 0.04),
        _vote(sum(map(str.isupper, text)) / letters, 0.1, 0.3),
        _vote(sum(map(str.isdigit, text)) / len(text), 0.1, 0.3),
        _vote(1 - len(set(phrases)) / max(1, len(phrases)), 0.1, 0.25),
        _vote(1 - len(set(lines)) / len(lines), 0.1, 0.4),
        _vote(abs(mean - 5.5), 2, 5),
        SILENT if n < 30 else _vote(-sum(len(w) < 4 for w in words) / n, -0.1, -0.03)])


def rule_accuracies(patterns: dict[str, int], steps: int = 100) -> tuple[float, np.ndarray, dict[str, float]]:
    """(share of good texts, chance of each vote per rule and class, chance to be good per vote pattern).

    Starts from the majority of votes, which also fixes which class is the good one.
    """
    names, n = list(patterns), np.array(list(patterns.values()), float)
    cast = np.array([[[v == k for k in (GOOD, BAD, SILENT)] for v in p] for p in names], float)
    good = (cast[:, :, 0].sum(1) + 1) / (cast[:, :, :2].sum((1, 2)) + 2)
    for _ in range(steps):
        share = (n @ good + 1) / (n.sum() + 2)
        chance = np.stack([np.einsum("p,prv->rv", n * w, cast) + 0.5 for w in (good, 1 - good)])
        chance /= chance.sum(2, keepdims=True)
        logs = np.einsum("prv,crv->cp", cast, np.log(chance)) + np.log([[share], [1 - share]])
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return share, chance, dict(zip(names, good))


@lru_cache(1 << 17)
def shape(word: str, buckets: int) -> int:
    """Bucket of a word's shape: its case and length, or the signs in it."""
    core = word.strip(".,;:?()'\"-")
    case = "upper" if len(core) > 1 and core.isupper() else "title" if core[:1].isupper() else "lower"
    signs = str(min(len(core), 12)) if core.isalpha() else "".join(c for c in core if not c.isalpha())[:4]
    return 2 + crc32((case + signs).encode()) % (buckets - 2)


def features(text: str | None, buckets: int) -> np.ndarray:
    """A constant, the share of phrases seen before in the text, and hashed shares of word shapes."""
    words = text.split() if text else []
    phrases = list(zip(words, words[1:], words[2:]))
    out = np.bincount([shape(w, buckets) for w in words] or [0], minlength=buckets).astype(np.float32) / max(1, len(words))
    out[:2] = 1, (len(phrases) - len(set(phrases))) / max(1, len(words))
    return out


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", buckets: int = 1024,
        sample_docs: int = 4000, steps: int = 400) -> np.ndarray:
    """Weights of the linear scorer.

    The rules' accuracies come from the votes on all rows.  The scorer is fitted on about
    ``sample_docs`` rows chosen by the hash of their text; copies of a text count once, in
    small tables and large ones.  Without rows all weights are 0.
    """
    rows = docs.select(F.col(text).alias("text"))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"votes": [votes(t) for t in b["text"]]})

    # Seven rules with three answers: at most 2187 patterns, whatever the corpus size.
    patterns = {r["votes"]: r["n"] for r in staged(rows.mapInPandas(vote, "votes string").groupBy("votes")
                                                  .agg(F.count("*").alias("n")), "vote-patterns").collect()}
    if not patterns:
        return np.zeros(buckets)
    _, _, good = rule_accuracies(patterns)
    limit = min(1 << 40, math.ceil((1 << 40) * sample_docs / sum(patterns.values())))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"votes": [votes(t) for t in b["text"]],
                                "x": [features(t, buckets).tobytes() for t in b["text"]]})

    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < limit).distinct().mapInPandas(
        describe, "votes string, x binary").collect()
    x = np.frombuffer(b"".join(bytes(r["x"]) for r in sample), np.float32).reshape(-1, buckets).astype(float)
    y, w, speed = np.array([good[r["votes"]] for r in sample]), np.zeros(buckets), np.zeros(buckets)
    for _ in range(steps):
        gap = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - y
        step = x.T @ gap / max(1, len(y)) + 1e-5 * w
        speed += step ** 2
        w -= 0.5 * step / np.sqrt(speed + 1e-12)
    return w


def score(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text",
          threshold: float = 0.5) -> DataFrame:
    """(key, score, keep) for every row; ``score`` is the chance (0 to 1) that the text is good.

    Texts that are null or have no words score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w = sent.value
        for b in batches:
            s = pd.Series([1 / (1 + math.exp(-max(-30.0, min(30.0, float(features(t, len(w)) @ w)))))
                           if t and not t.isspace() else 0.0 for t in b.pop("text_")], index=b.index, dtype="float64")
            yield b.assign(score=s, keep=s >= threshold)

    rows = docs.select(key, F.col(text).alias("text_"))
    return rows.mapInPandas(rate, f"`{key}` {rows.schema[0].dataType.simpleString()}, score double, keep boolean")
