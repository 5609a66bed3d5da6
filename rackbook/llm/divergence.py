"""How differently the sources of a language use its words.

Each source has a column with its count of every term.  Terms are reordered so that equal
counts stand together and each column is kept as runs.  Two sources are then compared run
by run: where the boundaries of both meet, one value stands for all terms in between.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackbook.llm.common import in_slices, staged

#: Bytes of text whose terms are counted at once; terms x sources compared at once.
COUNTED, CELLS = 16 << 20, 1 << 21
#: For each byte: A-Z in lower case, other letters and bytes of non-ASCII characters as they are, the rest a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def terms_of(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The terms of UTF-8 texts, one after the other, and for each text where its terms end."""
    data = np.frombuffer(b" ".join(texts).translate(LETTERS) + b" ", np.uint8)
    inside = data != 32
    first = np.flatnonzero(inside & np.append(True, ~inside[:-1]))
    letters = np.cumsum(inside)
    offsets = np.append(letters[first] - 1, letters[-1]).astype(np.int32)
    terms = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return terms, np.searchsorted(first, np.cumsum([len(t) + 1 for t in texts]))


def term_counts(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """(lang, source, term, n, docs): uses of each term in each group, and documents that hold it.

    Each group also has a row without a term, so that groups without terms are known.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (part for batch in batches for part in in_slices(batch, "text", COUNTED)):
            lang, source = (b.column(c).dictionary_encode() for c in ("lang", "source"))
            known, group = np.unique(lang.indices.to_numpy() * np.int64(len(source.dictionary)) + source.indices.to_numpy(), return_inverse=True)
            terms, ends = terms_of(b.column("text").to_pylist())
            terms = terms.dictionary_encode()
            n = max(len(terms.dictionary), 1)
            # First the terms of each text, then those of each group.
            held, uses = np.unique(np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)) * n + terms.indices.to_numpy(), return_counts=True)
            found, at = np.unique(group[held // n] * n + held % n, return_inverse=True)
            g = np.concatenate([known[found // n], known])
            none = [0] * len(known)
            yield pa.RecordBatch.from_pydict({
                "lang": lang.dictionary.take(pa.array(g // len(source.dictionary))),
                "source": source.dictionary.take(pa.array(g % len(source.dictionary))),
                "term": pa.concat_arrays([terms.dictionary.take(pa.array(found % n)), pa.nulls(len(known), pa.binary())]),
                "n": pa.array(np.append(np.bincount(at, uses, len(found)), none).astype(np.int64)),
                "docs": pa.array(np.append(np.bincount(at, minlength=len(found)), none).astype(np.int64))})

    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source"))),
                       F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    # Tasks have added up counts already; dealt by term, all later groupings need no other shuffle.
    return (rows.mapInArrow(count, "lang string, source string, term binary, n long, docs long").repartition("lang", "term")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(count: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(10^9 (count + 2) / (total + 2 terms)), by three digits at a time so that 64 bits hold every step."""
    rest, size, p = count + 2, total + 2 * terms, 0
    for _ in range(3):
        rest = rest * 1000
        p, rest = p * 1000 + rest // size, rest % size
    return p + 1


def compare_columns(counts: np.ndarray, alike: np.ndarray, totals: list[int], terms: int) -> Iterator[tuple[int, int, int]]:
    """(i, j, value) for each two columns of ``counts``; row r stands for ``alike[r]`` terms with the same counts."""
    if not len(counts):
        yield from ((i, j, 0) for i in range(len(totals)) for j in range(i))
        return
    # Columns with the fewest changes sort first, so that their runs stay long.
    order = np.lexsort(counts.T[np.argsort((counts > 0).sum(0))[::-1]])
    counts, ends = counts[order], np.cumsum(alike[order])
    runs = []
    for i, total in enumerate(totals):
        column = counts[:, i]
        last = np.flatnonzero(np.append(column[1:] != column[:-1], True))
        runs.append((ends[last], share(column[last], total, terms)))
    for i, (ends_i, share_i) in enumerate(runs):
        for j, (ends_j, share_j) in enumerate(runs[:i]):
            ends = np.union1d(ends_i, ends_j)
            p, q = share_i[np.searchsorted(ends_i, ends)], share_j[np.searchsorted(ends_j, ends)]
            yield i, j, int(((p - q) ** 2 // (p + q)) @ np.diff(ends, prepend=0))


def _compare_block(counts: pa.Table, groups: pa.Table) -> pa.Table:
    """Values of each two sources of a language over one block of its terms."""
    sources = groups["source"].combine_chunks()
    matrix = np.zeros((len(counts), len(sources)), np.int64)
    if len(counts):
        uses = counts["uses"].combine_chunks()
        held = uses.flatten()
        row = np.repeat(np.arange(len(uses)), np.diff(uses.offsets.to_numpy()))
        matrix[row, pc.index_in(held.field("source"), sources).to_numpy()] = held.field("n").to_numpy()
    found = list(compare_columns(matrix, counts["alike"].to_numpy(), groups["total"].to_pylist(), groups["terms"][0].as_py()))
    i, j, value = np.array(found, np.int64).reshape(-1, 3).T
    return pa.table({"lang": pa.array([groups["lang"][0].as_py()] * len(i), pa.string()),
                     "a": sources.take(pa.array(i)), "b": sources.take(pa.array(j)), "value": pa.array(value)})


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): how the sources of each language differ in their use of terms.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case; those in at least
    ``min_docs`` documents of a language count.  A group gives a term the smoothed share p
    of its uses, in billionths; two shares p and q differ by (p - q)^2 / (p + q), rounded
    down.  Part ``pair`` has the summed difference to each other source of the language,
    part ``term`` the ``top_terms`` terms that a source uses most above the whole language.

    Null texts, languages and sources read as empty.  A language without kept terms gives
    pairs of value 0, an only source no pairs, an empty table no rows; repeated rows count.
    """
    counts = staged(term_counts(docs, text, lang, source), "term-counts")
    known = counts.filter(F.col("term").isNotNull())
    vectors = staged(known.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n_lang"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("uses"))
        .filter(F.col("docs") >= min_docs).drop("docs"), "term-vectors")
    # Terms with the same count in every source are one row: a common pattern is never gathered.
    alike = staged(vectors.groupBy("lang", "uses").agg(F.count("*").alias("alike")), "alike-terms")

    uses = vectors.select("lang", "term", "n_lang", F.inline("uses"))
    languages = (counts.filter(F.col("term").isNull()).groupBy("lang").agg(F.count("*").alias("sources"))
                 .join(vectors.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("total_lang")), "lang", "left")
                 .join(alike.groupBy("lang").agg(F.count("*").alias("rows")), "lang", "left").na.fill(0)
                 .withColumn("blocks", F.ceil((F.col("rows") * F.col("sources") + 1) / CELLS)))
    groups = staged(counts.filter(F.col("term").isNull()).select("lang", "source")
                    .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").na.fill(0, ["total"])
                    .join(languages, "lang"), "term-groups")

    blocks = groups.select("lang", "source", "total", "terms", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    dealt = alike.join(languages.select("lang", "blocks"), "lang").select(
        "lang", "uses", "alike", F.pmod(F.xxhash64("uses"), "blocks").alias("block"))
    pairs = (dealt.groupBy("lang", "block").cogroup(blocks.groupBy("lang", "block"))
             .applyInArrow(_compare_block, "lang string, a string, b string, value long")
             .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("p")
    pairs = pairs.select("lang", both, "value").select("lang", "p.source", F.lit("pair").alias("part"), "p.item", "value")

    p = "1 + (1000000000BD * ({} + 2)) div ({} + 2 * terms)"  # as a decimal, so that large counts fit
    terms = (uses.join(groups, ["lang", "source"])
             .withColumns({"p": F.expr(p.format("n", "total")), "q": F.expr(p.format("n_lang", "total_lang"))}).filter("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                     F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .unionByName(terms.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)))
