"""Main text of web pages, with templates deduced from pages of the same host.

Tokens (elements with their path, texts with their element) that occur in the same pages
equally often form an equivalence class.  A text in the class of its own element comes with
every use of it: both are template.  Template texts and page furniture go; what fills the
remaining slots of the article is its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackbook.llm.common import broadcast_if_small, staged

#: Elements whose content is never article text.
FURNITURE = {"head", "title", "script", "style", "noscript", "template", "nav", "menu", "footer", "aside", "form",
             "button", "select", "textarea", "iframe", "svg", "dialog", "object", "canvas"}
#: Names in a class, id or role that mark furniture: whole names made of such words only.
MARK = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|newsletter|subscri\w*|"
        r"sidebar|comments?|replies|disqus|breadcrumbs?|menu|navbar|nav|navigation|share|social|related|"
        r"footer|popup|modal|login|search|complementary|contentinfo)")
MARKED = re.compile(rf"(?<!\S){MARK}(?:[_-]+{MARK})*(?!\S)", re.I)
#: Elements within a line of text; all others start a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that end when another of the group starts beside them.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}


class Blocks(HTMLParser):
    """Splits a page into blocks of text: (path of open elements, is furniture, part of the page, text).

    The part is "marked article" or "marked main" if only a class, id or role says that the
    element, or one around it, is furniture.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, int, str]] = [("", "", 0, "body")]
        self.found: list[tuple[str, int, str, str]] = []
        self.paths: list[str] = []
        self.words: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.found.append((*self.open[-1][1:], text))
        self.words = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        # 1: only by its names; 2: for certain
        hidden = 2 if any(k == "hidden" for k, _ in attrs) else int(tag not in ("html", "body") and bool(MARKED.search(marks)))
        if tag in INLINE and (tag in EMPTY or not hidden):
            self.words.append(" " if tag == "br" else "")
            return
        self.end_block()
        if tag in EMPTY:
            return
        if self.open[-1][0] == "p" and tag not in INLINE:
            self.open.pop()
        while self.open[-1][0] in SIBLINGS.get(tag, ()):
            self.open.pop()
        _, path, furniture, part = self.open[-1]
        path += f"/{tag}" + (f".{marks}" if marks else "")
        furniture = max(furniture, hidden, 2 * (tag in FURNITURE or (tag == "header" and part == "body")))
        if tag in ("article", "main"):
            marked = "marked " if furniture == 1 or part.startswith("marked") else ""
            part = marked + ("article" if tag == "article" or part.endswith("article") else "main")
            furniture &= 2
        self.open.append((tag, path, furniture, part))
        self.paths.append(path)

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
        if at:
            self.end_block()
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        self.words.append(data)


def _text_token(path: str, text: str) -> str:
    return f"{path}\n{xxhash.xxh64_hexdigest(text.encode('utf-8', 'replace'))}"


def templates(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """(host, texts): the template texts of each host, as tokens.

    Texts outside articles count.  Equal occurrence vectors are recognised by the sum of
    hashed (page, count) pairs, so no host's pages are gathered anywhere.
    """
    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for page, host, html in zip(b["page"], b["host"], b["html"]):
                parsed, counts = Blocks(html), {}
                texts = [(p, _text_token(p, t)) for p, gone, part, t in parsed.found if part == "body" and not gone]
                for path, token in [*((p, "") for p in parsed.paths), *texts]:
                    counts[path, token] = counts.get((path, token), 0) + 1
                holders = {p for p, _ in texts}
                out += [(host, path, token, xxhash.xxh64_intdigest(f"{page} {n}") >> 1)
                        for (path, token), n in counts.items() if path in holders]
            yield pd.DataFrame(out, columns=["host", "path", "token", "seen"])

    classes = (pages.filter("host IS NOT NULL").mapInPandas(tokens, "host string, path string, token string, seen long")
               .groupBy("host", "path", "token").agg(F.count("*").alias("n"), F.bit_xor("seen").alias("vector"))
               .filter(F.col("n") >= min_pages))
    classes = staged(classes, "token-classes")
    holders = classes.filter("token = ''").drop("token")
    return (classes.filter("token <> ''").join(holders, ["host", "path", "n", "vector"])
            .groupBy("host").agg(F.collect_set("token").alias("texts")))


def main_text(html: str, template: set[str]) -> str:
    """Article text of a page, one line per block; empty if nothing is left."""
    kept = [(part, t) for path, gone, part, t in Blocks(html).found
            if not gone and (part != "body" or not template or _text_token(path, t) not in template)]
    part = next((p for p in ("article", "main", "marked article", "marked main") if any(k == p for k, _ in kept)), None)
    return "\n".join(t for p, t in kept if part in (None, p))


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(key, url, text, n_chars) for every page; a null page counts as empty, a page without host has no template."""
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url_"), F.coalesce(html, F.lit("")).alias("html"),
                        F.lower(F.regexp_extract(url, r"^\w+://([^/?#]+)", 1)).alias("host"))
    known = rows.join(broadcast_if_small(staged(templates(rows), "templates")), "host", "left").drop("host")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            text = pd.Series([main_text(h, set(t) if t is not None else set())
                              for h, t in zip(b["html"], b["texts"])], index=b.index, dtype="object")
            yield pd.DataFrame({"page": b["page"], "url": b["url_"], "text": text, "n_chars": text.map(len).astype("int64")})

    kind = rows.schema["page"].dataType.simpleString()
    return known.mapInPandas(read, f"page {kind}, url string, text string, n_chars long").select(
        F.col("page").alias(key), F.col("url").alias(url), "text", "n_chars")
