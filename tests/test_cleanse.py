"""Cell cleansing expressions against hand-worked cases."""

from __future__ import annotations

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rackbook import registry as R
from rackbook.functions import cleanse as C

CASES = [
    ("clean_text", " a \tb\r\n", "a b"),
    ("clean_text", " N/a ", None),
    ("clean_text", " ", None),
    ("clean_text", "#N/A", None),
    ("clean_text", "Keep  Case", "Keep Case"),
    ("clean_text", None, None),
    ("clean_id", " acme. dc .01", "acme.dc.01"),
    ("clean_id", "N A", "NA"),
    ("split_ids", "- b\r\n - a; c,,b", ["b", "a", "c", "b"]),
    ("split_ids", "a b, -c, none", ["ab", "-c"]),
    ("split_ids", "--a", ["-a"]),
    ("split_ids", None, []),
    ("split_locations", "a b;c,\nnull", ["a", "b", "c"]),
    ("split_locations", "- a", ["-", "a"]),
    ("split_locations", None, []),
    ("fold_homoglyphs", " CMDB ", "СMDB"),
    ("fold_homoglyphs", "  ", None),
    ("canonical_service_type", "CУБД", "СУБД"),
    ("canonical_service_type", "Реляционные СУБД", "СУБД"),
    ("canonical_service_type", "Е-mail", "Серверы приложений и т.д."),
    ("canonical_service_type", "E-mail", "Коммуникации (АТС, Почта, мессенджеры, СМС шлюзы и т.д.)"),
    ("canonical_service_type", "Интеграционная шина (MQ, ETL, API)", "Интеграционная шина  (MQ, ETL, API)"),
    ("canonical_service_type", None, "Серверы приложений и т.д."),
    ("location_from_network", "acme.net.dc01.app", "acme.dc.01"),
    ("location_from_network", "acme.dc.01.app", None),
    ("location_from_network", "acme.office.hq_2.lan", "acme.office.hq_2"),
    ("location_from_network", "acme.office.lan.1", "acme.office"),
    ("location_from_network", "acme.office.hq.dc7", "acme.dc.7"),
    ("location_from_network", "acme.office", None),
    ("external_id", "acme.dc.01", "01"),
    ("external_id", "plain", "plain"),
    ("coerce_vlan", "10.9", 10),
    ("coerce_vlan", "1e2", 100),
    ("coerce_vlan", "10d", None),
    ("coerce_vlan", "-5", -5),
    ("coerce_vlan", "-5.7", -5),
    ("coerce_vlan", "около 12", None),
    ("coerce_vlan", "trunk", None),
]


@pytest.mark.parametrize("op,value,expected", CASES)
def test_column_functions(spark, op, value, expected):
    df = spark.createDataFrame([(value,)], "x string")
    got = df.select(getattr(C, op)(F.col("x")).alias("y")).first()["y"]
    assert got == expected


@pytest.mark.parametrize("location,expected", [
    ("acme.dc.01", "dc01"), ("acme.office.hq.2", "office_hq.2"), ("other.dc.01", "other_dc_01"),
    ("Офисы", "loc"), ("acme.office.a/b", "office_a_b")])
def test_location_token(spark, location, expected):
    df = spark.createDataFrame([(location, "acme")], "l string, p string")
    assert df.select(C.location_token(F.col("l"), F.col("p")).alias("t")).first()["t"] == expected


def test_location_token_without_prefix(spark):
    df = spark.createDataFrame([("acme.dc.01", "")], "l string, p string")
    assert df.select(C.location_token(F.col("l"), F.col("p")).alias("t")).first()["t"] == "acme_dc_01"


def test_infer_locations(spark):
    df = spark.createDataFrame([([], ["a.dc02.x", "z", "a.office.lan", "a.dc02.y"]), (["b", "a", "b"], ["a.dc01.x"])],
                               "e array<string>, n array<string>")
    got = [r["l"] for r in df.select(C.infer_locations(F.col("e"), F.col("n")).alias("l")).collect()]
    assert got == [["a.dc.02", "a.office"], ["a", "b"]]


WS = " \t\n\r   \x1c\x85"


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aZ.-,;N/") + list(WS)), max_size=20))
def test_clean_text_collapses_whitespace(spark, text):
    got = spark.createDataFrame([(text,)], "x string").select(C.clean_text("x").alias("y")).first()["y"]
    # Whitespace as the cleansing rule defines it: TAB..CR, U+001C..U+001F, NEL and space separators (Zs).
    collapsed = regex.sub(r"[\t-\r\x1c-\x1f\x85\p{Zs}]+", " ", text).strip(" ")
    if got is not None:
        assert got == collapsed
    else:
        assert collapsed == "" or collapsed.lower() in R.NA_WORDS or text in R.NA_CELL_TEXTS


def test_clean_text_is_idempotent_on_plain_text(spark):
    values = ["a  b", " x ", "nan", "Tier 3", "", None, "N/A ", "a\r\nb"]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    once = df.select(C.clean_text("x").alias("y"))
    twice = once.select(C.clean_text("y").alias("z"), "y")
    for r in twice.collect():
        assert r["z"] == r["y"]


def test_cells_of_a_map_are_cleaned_like_single_texts(spark):
    texts = [None, "", " ", " a \tb\r\n", "\u00a0x\u2003 y", " N/a ", "#N/A", "#N/A ", "-1.#IND", " Null", "nan b", "Keep  Case", "НЕТ  данных"]
    df = spark.createDataFrame([({str(i): t for i, t in enumerate(texts)},)], "cells map<string,string>")
    single = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", C.clean_text("t").alias("t"))
    assert df.select(C.clean_cells("cells").alias("c")).first().c == {str(r.i): r.t for r in single.collect()}
