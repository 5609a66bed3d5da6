"""Document and workbook files hold every value exactly, however large or odd."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rackbook import registry as R
from rackbook.sources import sinks, xlsx
from rackbook.sources.documents import _dump, document_rows, entity_lines, read_documents, write_documents

# Made-up values that YAML, XML or a spreadsheet could change.
ODD = ["no", "007", "1:30", "2026-01-05", "=", "~", "", " outer ", "a\nb", "a\r\nb\r", "a\u2028b\u2029c\x85d", "tab\tnul\x00bell\x07", "\ufeffbom",
       "_x0041_", "NA", "- x", "a: b", "#", "'\"\\", "\U0001f600", "\uffff", "x" * 5000]
TEXT = st.one_of(st.sampled_from(ODD), st.text(st.characters(exclude_categories=["Cs"])))
VALUES = st.recursive(st.one_of(st.none(), st.booleans(), st.integers(), st.floats(allow_nan=False, allow_infinity=False), TEXT),
                      lambda v: st.one_of(st.lists(v), st.dictionaries(TEXT, v)), max_leaves=8)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(TEXT, VALUES, min_size=1))
def test_any_json_value_comes_back_from_yaml(entities):
    data = "ns:\n" + "".join(entity_lines(i, json.dumps(v)) for i, v in entities.items())
    rows = list(document_rows(data.encode()))
    assert [(r[0], r[2], json.loads(r[4]), r[5]) for r in rows] == [("ns", i, v, None) for i, v in entities.items()]


def test_a_document_written_by_many_tasks_is_whole_and_in_order(spark):
    out = tempfile.mkdtemp(prefix="rackbook-files-test-")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(3000, numPartitions=7).selectExpr(
            "IF(id < 2900, 'big', 'small') AS folder", "'d/doc.yaml' AS file", "concat('ns', id DIV 1000) AS namespace",
            "concat('id.', id) AS entity_id", "to_json(named_struct('n', id)) AS attrs", "id AS ord").orderBy("attrs")
        summary = {(r["folder"], r["n_rows"]) for r in write_documents(rows, out).collect()}
        ranges = {p.name for p in Path(out).glob("_summary/*/ranges/*.parquet")}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert summary == {("big", 2900), ("small", 100)} and len(ranges) > 2
    found = read_documents(spark, out).orderBy("catalog", "ns_ord", "entity_ord").collect()
    assert [(r["catalog"], r["namespace"], r["entity_id"], json.loads(r["attrs"])) for r in found] == [
        ("big" if i < 2900 else "small", f"ns{i // 1000}", f"id.{i}", {"n": i}) for i in range(3000)]
    assert not list(Path(out).glob("_ranges/*"))


def test_broken_and_unusual_documents_are_rows(spark):
    root = Path(tempfile.mkdtemp(prefix="rackbook-files-test-"))
    texts = {"a/x/bad.yaml": "a: [", "a/list.yml": "- 1", "a/empty.yaml": "", "b/root.yaml": "imports: [x.yaml]\nnone: {}\n",
             "b/dates.yaml": "ns:\n  2026-01-05: {d: 2026-01-05}\n", "b/latin.yaml": None, "b/notes.txt": "ns: 1"}
    for name, text in texts.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(b"a: \xff" if text is None else text.encode())
    rows = read_documents(spark, str(root)).collect()
    assert sorted((r["catalog"], r["file"]) for r in rows if r["error"]) == [("a", "list.yml"), ("a", "x/bad.yaml"), ("b", "latin.yaml")]
    assert sorted((r["file"], r["namespace"], r["entity_id"] or "", r["attrs"]) for r in rows if not r["error"]) == [
        ("dates.yaml", "ns", "2026-01-05", '{"d": "2026-01-05"}'), ("root.yaml", "imports", "", '["x.yaml"]'), ("root.yaml", "none", "", "{}")]


@pytest.fixture
def regions(spark):
    def rows(catalog, values, workbook="regions.xlsx", sheet="Регионы"):
        return spark.createDataFrame([(catalog, workbook, sheet, v, i) for i, v in enumerate(values)],
                                     "catalog string, workbook string, sheet string, values array<string>, ord int")
    return rows


def test_workbook_cells_come_back_exactly(spark, regions):
    out = tempfile.mkdtemp(prefix="rackbook-files-test-")
    values = [[f"id{i}", t, None] for i, t in enumerate(ODD)]
    run = sinks.write_workbooks(regions("c", values), out).first()
    assert (run["n_rows"], run["n_cut"], run["error"]) == (len(ODD), 0, None)
    tree = Path(tempfile.mkdtemp(prefix="rackbook-files-test-"))
    (tree / "c/деп 1").mkdir(parents=True)
    (tree / "c/деп 1/regions.xlsx").write_bytes(Path(run["path"]).read_bytes())
    (tree / "c/broken.xlsx").write_bytes(b"PK no workbook")
    found = sinks.scan_workbook_files(spark, str(tree))
    assert [(r["file"], r["sheet"]) for r in found.filter("error IS NOT NULL").collect()] == [("c/broken.xlsx", None)]
    rows = found.filter("file = 'c/деп 1/regions.xlsx'").orderBy("row_ord").collect()
    assert {(r["catalog"], r["sheet"], r["error"]) for r in rows} == {("c", "Регионы", None)}
    assert [[r["cells"][h] for h in R.EXPORT_SHEETS["Регионы"]] for r in rows] == values


def test_a_full_sheet_goes_on_and_a_bad_catalog_stops_no_other(spark, regions, monkeypatch):
    out = tempfile.mkdtemp(prefix="rackbook-files-test-")
    monkeypatch.setattr(xlsx, "MAX_ROWS", 5)
    from io import BytesIO
    file = BytesIO()
    book = xlsx.WorkbookWriter(file)
    book.start_sheet("Сети", ["ID"])
    for i in range(11):
        book.write_row([str(i)])
    book.close()
    sheets = list(xlsx.read_workbook(file.getvalue()))
    assert [name for _, name, _ in sheets] == ["Сети", "Сети (2)", "Сети (3)"]
    assert [r[0] for *_, rows in sheets for r in rows[1:]] == [str(i) for i in range(11)]

    rows = regions("good", [["a", "x" * 40_000, None]]).union(regions("bad", [["b"]], sheet="a name of far more than 31 characters"))
    runs = {r["catalog"]: r for r in sinks.write_workbooks(rows, out).collect()}
    assert runs["bad"]["error"] and not runs["good"]["error"] and runs["good"]["n_cut"] == 1
    assert (Path(out) / "good/CURRENT").exists() and not (Path(out) / "bad/CURRENT").exists()


def test_small_documents_are_written_once_by_many_tasks(spark):
    out = tempfile.mkdtemp(prefix="rackbook-files-test-")
    rows = spark.range(3000).selectExpr("concat('c', id DIV 30) AS folder", "concat('d/', id, '.yaml') AS file", "'ns' AS namespace",
                                        "concat('id.', id) AS entity_id", "'{}' AS attrs", "id AS ord")
    assert write_documents(rows, out).selectExpr("count(DISTINCT path)", "sum(n_rows)").first() == (3000, 3000)
    tasks = spark.read.parquet(*map(str, Path(out).glob("_summary/*/ranges"))).groupBy("place").agg({"file": "count", "name": "count"}).collect()
    assert len(tasks) > 2 and all(r["count(name)"] <= 2 < r["count(file)"] for r in tasks)
    assert len(list(Path(out).glob("c*/d/*.yaml"))) == 3000 and read_documents(spark, out).count() == 3000


@settings(max_examples=300, deadline=None)
@given(TEXT, VALUES)
def test_entities_look_as_yaml_writes_them(entity_id, value):
    lines = _dump({entity_id: value}).removesuffix("\n").split("\n")
    assert entity_lines(entity_id, json.dumps(value)) == "".join(f"  {line}\n" for line in lines)
