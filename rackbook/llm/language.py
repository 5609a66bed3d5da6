"""Language identification by compression.

Text in a language compresses best against a dictionary of that language.  One raw
zstandard dictionary is built per language from labelled texts; each text is compressed
with every dictionary and takes the language of the smallest output.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of letters in any script.
LETTERS = re.compile(r"[^\W\d_]+")
LEVEL = 6
#: Bytes compressed at once.  A dictionary helps each block anew, so the lead grows with the text.
BLOCK = 8 << 10


def letters_only(text: str) -> bytes:
    """Lower-cased words of letters, joined by single spaces."""
    return " ".join(LETTERS.findall(text.lower())).encode("utf-8", "replace")


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", order: Column | None = None,
        sample_docs: int = 400, dictionary_bytes: int = 64 << 10) -> dict[str, bytes]:
    """A raw dictionary for each non-null language, the most frequent language first.

    Fitted on a bounded sample: about ``sample_docs`` labelled rows of each language,
    chosen by the hash ``order`` (of the text unless given), up to a thousand bytes of
    each, ``dictionary_bytes`` in all.  Languages are counted over all rows.
    """
    rows = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = sorted(((-r["n"], r["lang"]) for r in
                     rows.groupBy(F.col(lang).alias("lang")).agg(F.count("*").alias("n")).collect()))
    if not counts:
        return {}
    place = F.pmod(order if order is not None else F.xxhash64(text), F.lit(1 << 40))
    share = F.create_map(*[F.lit(x) for n, name in counts
                           for x in (name, min(1 << 40, math.ceil((1 << 40) * sample_docs / -n)))])
    picked = rows.filter(place < share[F.col(lang)]).select(
        F.col(lang).alias("lang"), F.substring(text, 1, 4000).alias("text"), place.alias("place")).collect()
    found: dict[str, dict[bytes, None]] = {name: {} for _, name in counts}
    for r in sorted(picked, key=lambda r: (r["place"], r["text"])):
        found[r["lang"]][letters_only(r["text"])[:1000]] = None
    return {name: b" ".join(parts)[:dictionary_bytes] for name, parts in found.items() if any(parts)}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], key: str = "doc_id", text: str = "text",
             extra: tuple[str, ...] = (), min_margin: float = 0.01) -> DataFrame:
    """(key, *extra, lang_pred, score, rejected) for every row of ``docs``.

    ``lang_pred`` is the language whose dictionary gives the smallest output over all
    blocks of the text; on equal sizes the more frequent language.  ``score`` (0 to 1) weighs the
    best size against the others.  ``rejected`` marks texts whose lead over the second
    language is nothing or under ``min_margin`` of their smallest size.  A text that is null or has no
    letters gets ``und``, score 0 and is rejected; so does every text when nothing was learned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def guess(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coders = {}
        for name, raw in sent.value.items():
            d = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(level=LEVEL)
            coders[name] = zstandard.ZstdCompressor(level=LEVEL, dict_data=d, write_content_size=False)
        names = list(coders)

        def one(t: str | None) -> tuple[str, float, bool]:
            plain = letters_only(t) if t else b""
            if not plain or not names:
                return "und", 0.0, True
            blocks = [plain[i:i + BLOCK] for i in range(0, len(plain), BLOCK)]
            sizes = [sum(len(coders[n].compress(b)) for b in blocks) for n in names]
            best = min(range(len(names)), key=sizes.__getitem__)
            lead = min((s for i, s in enumerate(sizes) if i != best), default=sizes[best] + len(plain)) - sizes[best]
            score = 1 / sum(math.exp((sizes[best] - s) / 2) for s in sizes)
            return names[best], score, lead < max(1, min_margin * sizes[best])

        for b in batches:
            out = pd.DataFrame([one(t) for t in b.pop("text_")], columns=["lang_pred", "score", "rejected"])
            yield pd.concat([b.reset_index(drop=True), out], axis=1)

    rows = docs.select(key, *extra, F.col(text).alias("text_"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInPandas(guess, f"{schema}, lang_pred string, score double, rejected boolean")
