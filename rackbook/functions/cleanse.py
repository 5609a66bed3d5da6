"""Cell cleansing as native Spark column expressions.

Every function here takes and returns a :class:`~pyspark.sql.Column` and compiles to
built-in expressions (regex, ``transform``/``filter`` lambdas, literal maps), so it
runs inside the JVM with no Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rackbook import registry as R

# Whitespace as a spreadsheet user means it: ASCII controls TAB..CR, the information
# separators U+001C..U+001F, NEL and every Unicode space separator (Zs, including NBSP).
WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Zs}]"


def null_str() -> Column:
    """A typed string null."""
    return F.lit(None).cast("string")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(raw: Column) -> Column:
    return F.trim(F.regexp_replace(raw, WS + "+", " "))


def _missing(raw: Column, trimmed: Column) -> Column:
    return F.lower(trimmed).isin("", *R.NA_WORDS) | raw.isin(*R.NA_CELL_TEXTS)


def clean_text(c: Column | str) -> Column:
    """Collapse whitespace runs to one space and trim; empty and NA spellings -> null."""
    raw = _col(c)
    # The cleaned text is computed once and tested through a one-element array, which
    # keeps the generated code small when cleaning is nested inside other expressions.
    kept = F.filter(F.array(F.struct(raw.alias("r"), _trimmed(raw).alias("t"))), lambda s: ~_missing(s["r"], s["t"]))
    return F.try_element_at(kept, F.lit(1))["t"]


def clean_id(c: Column | str) -> Column:
    """Clean the text, then drop every remaining space.  Case is kept."""
    return F.regexp_replace(clean_text(c), " ", "")


def split_ids(c: Column | str) -> Column:
    """Parse a multi-line, bulleted, ``,``/``;`` separated ID list; null -> [].

    Each line loses its leading whitespace and one ``-`` bullet; pieces go through
    :func:`clean_id` and nulls are dropped.  Order and duplicates are kept.
    """
    raw = _col(c)
    pieces = F.flatten(F.transform(
        F.split(raw, r"[\r\n]"),
        lambda line: F.transform(F.split(F.regexp_replace(line, "^" + WS + "*-", ""), "[,;]"), clean_id)))
    ids = F.filter(pieces, lambda x: x.isNotNull())
    return F.when(raw.isNull(), F.array().cast("array<string>")).otherwise(ids)


def split_locations(c: Column | str) -> Column:
    """Parse a location cell: clean, split on runs of ``,`` ``;`` or space; null -> []."""
    return split_clean_locations(clean_text(c))


def split_clean_locations(t: Column | str) -> Column:
    """:func:`split_locations` of text that is already cleaned."""
    t = _col(t)
    locs = F.filter(F.transform(F.split(t, "[,; ]+"), clean_id), lambda x: x.isNotNull())
    return F.when(t.isNull(), F.array().cast("array<string>")).otherwise(locs)


def clean_cells(cells: Column | str) -> Column:
    """Every cell of a row cleaned as by :func:`clean_text`, as a map of the same keys."""
    # No code is generated for the function of a map's values, so the plain condition is faster here than an array.
    return F.transform_values(_col(cells), lambda k, v: F.when(~_missing(v, _trimmed(v)), _trimmed(v)))


def fold_homoglyphs(c: Column | str) -> Column:
    """Latin look-alikes -> Cyrillic, outer whitespace stripped; empty -> null."""
    folded = F.regexp_replace(F.translate(_col(c), R.HOMOGLYPHS_LATIN, R.HOMOGLYPHS_CYRILLIC),
                              f"^{WS}+|{WS}+$", "")
    return F.nullif(folded, F.lit(""))


def _fold_key_py(s: str) -> str:
    """Python twin of the matching key of :func:`canonical_service_type` (for literals)."""
    folded = s.translate(str.maketrans(R.HOMOGLYPHS_LATIN, R.HOMOGLYPHS_CYRILLIC))
    return " ".join(folded.split())


def _literal_map(d: dict[str, str]) -> Column:
    items = []
    for k, v in d.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


_ALLOWED_BY_KEY = {_fold_key_py(v): v for v in R.SERVICE_TYPES}


def canonical_service_type(c: Column | str) -> Column:
    """Map service-type text to one of the allowed values.

    A folded, whitespace-collapsed match against an allowed value returns that value's
    original spelling; otherwise an exact synonym; otherwise the default type.
    """
    raw = _col(c)
    key = F.regexp_replace(fold_homoglyphs(raw), WS + "+", " ")
    return F.coalesce(F.try_element_at(_literal_map(_ALLOWED_BY_KEY), key),
                      F.try_element_at(_literal_map(R.SERVICE_TYPE_SYNONYMS), raw),
                      F.lit(R.DEFAULT_SERVICE_TYPE))


def location_from_network(c: Column | str) -> Column:
    """Derive ``<prefix>.dc.<n>`` or ``<prefix>.office[.<site>]`` from a network ID."""
    n = _col(c)
    prefix = F.substring_index(n, ".", 1)
    dc = F.regexp_extract(n, r"\.dc(\d+)", 1)
    parts = F.split(n, r"\.")
    office_pos = F.array_position(parts, F.lit("office")).cast("int")
    nxt = F.try_element_at(parts, office_pos + 1)
    office = F.when(nxt.isNull() | nxt.isin("lan", "wan"), F.concat(prefix, F.lit(".office"))) \
        .otherwise(F.concat(prefix, F.lit(".office."), nxt))
    return (F.when(n.isNull(), F.lit(None).cast("string"))
            .when(dc != "", F.concat(prefix, F.lit(".dc."), dc))
            .when(n.rlike(r"\.office\.[a-zA-Z0-9-]") & (office_pos > 0), office)
            .otherwise(F.lit(None).cast("string")))


def infer_locations(explicit: Column, networks: Column) -> Column:
    """Explicit locations if any, else those derived from the networks; distinct, sorted."""
    derived = F.filter(F.transform(networks, location_from_network), lambda x: x.isNotNull())
    chosen = F.when(F.size(explicit) > 0, explicit).otherwise(derived)
    return F.array_sort(F.array_distinct(chosen))


def location_token(location: Column | str, prefix: Column | str) -> Column:
    """Shard token of a network location, given the catalog's ID prefix."""
    loc = _col(location)
    pre = _col(prefix)
    quoted = F.concat(F.lit(r"\Q"), pre, F.lit(r"\E"))
    dc = F.call_function("regexp_extract", loc, F.concat(quoted, F.lit(r"\.dc\.(\d+)")), F.lit(1))
    office = F.call_function("regexp_extract", loc, F.concat(quoted, F.lit(r"\.office\.(.+)")), F.lit(1))
    generic = F.call_function("btrim", F.regexp_replace(loc, "[^A-Za-z0-9]+", "_"), F.lit("_"))
    generic = F.when(generic == "", F.lit("loc")).otherwise(generic)
    has_prefix = pre.isNotNull() & (pre != "")
    return (F.when(has_prefix & (dc != ""), F.concat(F.lit("dc"), dc))
            .when(has_prefix & (office != ""), F.concat(F.lit("office_"), F.regexp_replace(office, "/", "_")))
            .otherwise(generic))


def external_id(c: Column | str) -> Column:
    """The last dot-separated segment of an ID."""
    return F.substring_index(_col(c), ".", -1)


def coerce_vlan(c: Column | str) -> Column:
    """Cleaned text read as a decimal number and truncated toward zero; else null."""
    return coerce_clean_vlan(clean_text(c))


def coerce_clean_vlan(t: Column | str) -> Column:
    """:func:`coerce_vlan` of text that is already cleaned."""
    t = _col(t)
    numeric = t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    # A double -> bigint cast truncates toward zero; try_cast gives null on overflow.
    return F.when(numeric, t).try_cast("double").try_cast("bigint")


def literal_map(d: dict[str, str]) -> Column:
    """A constant ``map<string,string>`` column (folded by the optimizer)."""
    return _literal_map(d)
