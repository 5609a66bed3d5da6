"""Reading and writing entity attributes held as JSON text.

Attributes are parsed once per row into a ``variant`` column and read with
``try_variant_get``; everything stays a native expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(attrs: Column | str = "attrs") -> Column:
    """The attributes as a variant; null when the text is not valid JSON."""
    c = F.col(attrs) if isinstance(attrs, str) else attrs
    return F.try_parse_json(c)


def _path(key: str) -> str:
    """JSON path of an attribute; dots step into nested objects."""
    if all(part.replace("_", "").isalnum() for part in key.split(".")):
        return "$." + key
    return "$['" + key + "']"


def text(v: Column, key: str) -> Column:
    """Attribute ``key`` as text: strings unchanged, other scalars rendered, missing -> null."""
    return F.try_variant_get(v, _path(key), "string")


def value(v: Column, key: str) -> Column:
    """Attribute ``key`` as a variant (SQL null when absent)."""
    return F.try_variant_get(v, _path(key), "variant")


def format_list(v: Column, key: str) -> Column:
    """Sheet-cell text of list attribute ``key``.

    Null, empty text and an empty list give ''; text is unchanged; a list drops its
    falsy items (null, '', false, 0, empty containers), renders the rest as text,
    sorts them by code point and joins them with ', ' keeping duplicates; any other
    scalar is rendered as text.
    """
    return format_list_value(value(v, key))


def format_list_value(x: Column) -> Column:
    """:func:`format_list` of a variant value."""
    items = F.try_variant_get(x, "$", "array<variant>")
    kept = F.filter(items, _truthy)
    joined = F.array_join(F.array_sort(F.transform(kept, _item_text)), ", ")
    is_bool = F.schema_of_variant(x) == "BOOLEAN"
    return (F.when(x.isNull() | F.is_variant_null(x), F.lit(""))
            .when(items.isNotNull(), joined)
            .when(is_bool, _item_text(x))
            .otherwise(F.coalesce(F.try_variant_get(x, "$", "string"), F.lit(""))))


def _item_text(e: Column) -> Column:
    b = F.try_variant_get(e, "$", "boolean")
    return (F.when(F.schema_of_variant(e) == "BOOLEAN", F.when(b, F.lit("True")).otherwise(F.lit("False")))
            .otherwise(F.try_variant_get(e, "$", "string")))


def _truthy(e: Column) -> Column:
    t = F.schema_of_variant(e)
    s = F.try_variant_get(e, "$", "string")
    falsy = (F.is_variant_null(e)
             | ((t == "STRING") & (s == ""))
             | ((t == "BOOLEAN") & ~F.coalesce(F.try_variant_get(e, "$", "boolean"), F.lit(False)))
             | (t.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")
                & (F.try_variant_get(e, "$", "double") == 0))
             | F.to_json(e).isin("[]", "{}"))
    return ~falsy


def string_list(v: Column, key: str) -> Column:
    """Attribute ``key`` as ``array<string>``: a list as is, a scalar as one element, else []."""
    x = value(v, key)
    items = F.try_variant_get(x, "$", "array<string>")
    scalar = F.try_variant_get(x, "$", "string")
    return (F.when(items.isNotNull(), items)
            .when(x.isNotNull() & ~F.is_variant_null(x) & scalar.isNotNull() & (scalar != ""), F.array(scalar))
            .otherwise(F.array().cast("array<string>")))


def json_object(fields: list[tuple[str, Column, Column | None]]) -> Column:
    """JSON text of an object with keys in the given order.

    Each field is ``(key, value, include)``; ``include`` of None means the key is always
    written (null included), otherwise it is written only where ``include`` is true.
    """
    frags = []
    for key, val, include in fields:
        one = F.to_json(F.struct(val.alias(key)), {"ignoreNullFields": "false"})
        frag = F.substring(one, F.lit(2), F.char_length(one) - 2)
        frags.append(frag if include is None else F.when(include, frag))
    return F.concat(F.lit("{"), F.concat_ws(",", *frags), F.lit("}"))
