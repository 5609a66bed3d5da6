"""YAML documents of catalogs, written from and read as rows of entities.

A document may be larger than the memory of a task.  The entities of all documents are dealt to
tasks in ranges; each task streams its documents to files.  Only the first and the last of its
documents can go on in other tasks; their parts are then joined in order, a megabyte at a time.
Every value comes back as it was.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, islice

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
import yaml
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from rackbook.session import stored
from rackbook.sources.storage import filesystem, new_file

#: Bytes copied at once, and bytes of documents that one task reads.
CHUNK, READ_BYTES = 1 << 20, 8 << 20
#: Entities that one task writes where there are many, and rows that leave a task at once.
WRITE_ENTITIES, BATCH = 20_000, 2_000
#: Strings with line breaks or control characters are quoted, so that none of them is folded or lost.
_QUOTED = re.compile("[\x00-\x08\n-\x1f\x7f-\x9f\u2028\u2029\ufeff]")

#: Names, paths and words that YAML reads as text without quotes; most keys and values are such.
_PLAIN = re.compile("(?!(?i:y|yes|n|no|true|false|on|off|null)$)[A-Za-zЁА-яё][A-Za-zЁА-яё0-9._/-]*(?: [A-Za-zЁА-яё0-9._/-]+)*")


class _Dumper(yaml.CSafeDumper):
    def ignore_aliases(self, data) -> bool:
        return True


_Dumper.add_representer(str, lambda dumper, s: dumper.represent_scalar(
    "tag:yaml.org,2002:str", s, style='"' if _QUOTED.search(s) else None))


class _Loader(yaml.CSafeLoader):
    """Reads dates as the text that stands there."""


_Loader.yaml_implicit_resolvers = {c: [r for r in rules if r[0] != "tag:yaml.org,2002:timestamp"]
                                   for c, rules in yaml.CSafeLoader.yaml_implicit_resolvers.items()}


def _dump(value) -> str:
    return yaml.dump(value, Dumper=_Dumper, allow_unicode=True, sort_keys=False, default_flow_style=False, width=1 << 30)


@lru_cache(1000)
def _heading(namespace: str) -> bytes:
    return _dump({namespace: None}).rpartition(" null")[0].encode() + b"\n"


@lru_cache(10_000)
def _short(value: str | bool | None) -> str:
    return _dump({"k": value})[3:-1]


def _scalar(value) -> str:
    """A scalar, or an empty list or mapping, as it stands behind its key."""
    if type(value) is str and _PLAIN.fullmatch(value):
        return value
    if value is None or type(value) is bool or type(value) is str and len(value) < 200:
        return _short(value)
    return _short.__wrapped__(value)


def _indented(text: str, indent: str) -> str:
    return "".join(f"{indent}{line}\n" for line in text.removesuffix("\n").split("\n"))


def _mapping(value: dict, indent: str) -> str:
    """The lines that :func:`_dump` gives for a mapping, without calling it for plain texts."""
    out = []
    for key, v in value.items():
        if len(key) > 100 or not _PLAIN.fullmatch(key):
            out.append(_indented(_dump({key: v}), indent))
        elif v and isinstance(v, dict):
            out.append(f"{indent}{key}:\n{_mapping(v, indent + '  ')}")
        elif v == []:
            out.append(f"{indent}{key}: []\n")
        elif not v or not isinstance(v, list):
            out.append(f"{indent}{key}: {_scalar(v)}\n")
        elif any(isinstance(x, (dict, list)) for x in v):
            out.append(_indented(_dump({key: v}), indent))
        else:
            out.append(f"{indent}{key}:\n" + "".join([f"{indent}- {_scalar(x)}\n" for x in v]))
    return "".join(out)


def entity_lines(entity_id: str | None, attrs: str | None) -> str:
    """One entity as lines below its namespace; without an ID, the namespace's whole value."""
    value = None if attrs is None else json.loads(attrs)
    return _indented(_dump(value).removesuffix("...\n"), "  ") if entity_id is None else _mapping({entity_id: value}, "  ")


def write_documents(rows: DataFrame, out_root: str) -> DataFrame:
    """Write ``rows`` (folder, file, namespace, entity_id, attrs, ord) as documents ``<out_root>/<folder>/<file>``.

    A document has its entities in the order of ``ord``, each namespace together.  Returns
    (folder, file, n_rows, path), one row per document.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex[:12]
    ranges = f"_ranges/{run}"

    def write_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = TaskContext.get().partitionId()  # ranges are dealt in order
        fs, root = filesystem(out_root)
        fs.create_dir(f"{root}/{ranges}", recursive=True)
        lines = ((r.folder, r.file, r.namespace, r.entity_id, r.attrs) for b in batches for r in b.itertuples(index=False))
        found: list[tuple] = []
        for i, ((folder, file), entities) in enumerate(groupby(lines, lambda r: r[:2])):
            if i > 1:  # the document before is neither the task's first nor its last, so it is whole
                *whole, name = found[-1]
                path = f"{root}/{whole[0]}/{whole[1]}"
                fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
                fs.move(f"{root}/{name}", path)
                found[-1] = (*whole, None)
            if len(found) > BATCH:
                yield pd.DataFrame(found[:-1])
                del found[:-1]
            name = f"{ranges}/{place}-{i}-{uuid.uuid4().hex[:8]}"
            first = last = None
            n = 0
            with fs.open_output_stream(f"{root}/{name}") as out:
                for _, _, namespace, entity_id, attrs in entities:
                    if not n or namespace != last:
                        out.write(_heading(namespace))
                    first, last, n = first if n else namespace, namespace, n + 1
                    out.write(entity_lines(entity_id, attrs).encode())
            found.append((folder, file, place, first, last, n, name))
        if found:
            yield pd.DataFrame(found)

    def join_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = filesystem(out_root)
        for b in batches:
            for folder, file, parts in b.itertuples(index=False):
                with new_file(out_root, f"{folder}/{file}") as out:
                    for i, part in enumerate(parts):
                        with fs.open_input_stream(f"{root}/{part['name']}") as source:
                            if i and part["first"] == parts[i - 1]["last"]:
                                source.read(len(_heading(part["first"])))  # the namespace goes on
                            while chunk := source.read(CHUNK):
                                out.write(chunk)
            yield pd.DataFrame({"folder": b["folder"], "file": b["file"], "n_rows": [sum(p["n"] for p in parts) for parts in b["parts"]]})

    summary = f"{out_root.rstrip('/')}/_summary/{run}"
    order = ["folder", "file", "ord"]
    # Stored, as dealing rows in ranges reads them twice.  Many small documents take long for their bytes, so entities count.
    rows = stored(rows.select(*order, "namespace", "entity_id", "attrs"), "documents-to-write")
    n = rows.count()
    tasks = min(1 + n // 1000, max(spark.sparkContext.defaultParallelism, n // WRITE_ENTITIES))
    (rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select("folder", "file", "namespace", "entity_id", "attrs")
     .mapInPandas(write_ranges, "folder string, file string, place int, first string, last string, n long, name string")
     .write.parquet(f"{summary}/ranges"))
    written = spark.read.parquet(f"{summary}/ranges")
    joined = (written.filter("name IS NOT NULL").groupBy("folder", "file")
              .agg(F.sort_array(F.collect_list(F.struct("place", "first", "last", "name", "n"))).alias("parts"))
              .mapInPandas(join_ranges, "folder string, file string, n_rows long"))
    fs, root = filesystem(out_root)
    (written.filter("name IS NULL").select("folder", "file", F.col("n").alias("n_rows")).unionByName(joined)
     .withColumn("path", F.concat_ws("/", F.lit(root), "folder", "file")).write.parquet(f"{summary}/documents"))
    if fs.get_file_info(f"{root}/{ranges}").type == pafs.FileType.Directory:
        fs.delete_dir(f"{root}/{ranges}")  # this run's own parts, all joined now
    return spark.read.parquet(f"{summary}/documents")


@dataclass
class _Documents(InputPartition):
    """Documents that one task reads: (catalog, run, file, position in the catalog, path)."""

    documents: list[tuple[str, str | None, str, int, str]]


class YamlDocuments(DataSource):
    """Data source ``yaml_documents``: a folder tree of documents, one row per entity with its position.

    The first folder names the catalog.  Of a catalog's published runs (``_runs``) only the
    current one is read.  A top-level value that is no mapping, or an empty one, is one row
    without ``entity_id``.  A document that can't be parsed is one row with its ``error``.
    """

    @classmethod
    def name(cls) -> str:
        return "yaml_documents"

    def schema(self) -> str:
        return ("catalog string, file string, file_ord int, namespace string, ns_ord int, entity_id string, "
                "entity_ord long, attrs string, error string")

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options["path"])


class _Reader(DataSourceReader):
    def __init__(self, root: str) -> None:
        self.root = root

    def partitions(self) -> list[InputPartition]:
        fs, root = filesystem(self.root)
        found = []
        for info in fs.get_file_info(pafs.FileSelector(root, recursive=True)):
            catalog, _, file = info.path[len(root):].lstrip("/").partition("/")
            if info.type != pafs.FileType.File or not file.endswith((".yaml", ".yml")):
                continue
            run = ""
            if file.startswith("_runs/"):
                _, run, file = file.split("/", 2)
            found.append(((catalog, run, file), info))
        groups, size = [_Documents([])], 0
        for (catalog, run), documents in groupby(sorted(found, key=lambda f: f[0]), lambda f: f[0][:2]):
            for i, ((_, _, file), info) in enumerate(documents):
                if size > READ_BYTES:
                    groups.append(_Documents([]))
                    size = 0
                groups[-1].documents.append((catalog, run or None, file, i, info.path))
                size += info.size + 4096
        return groups

    def read(self, partition: _Documents) -> Iterator[pa.RecordBatch]:
        names = ["catalog", "file", "file_ord", "namespace", "ns_ord", "entity_id", "entity_ord", "attrs", "error"]
        kinds = [pa.string(), pa.string(), pa.int32(), pa.string(), pa.int32(), pa.string(), pa.int64(), pa.string(), pa.string()]
        rows = self._rows(partition)
        while batch := list(islice(rows, BATCH)):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*batch), kinds)], names)

    def _rows(self, partition: _Documents) -> Iterator[tuple]:
        fs, root = filesystem(self.root)
        current: dict[str, str] = {}
        for catalog, run, file, file_ord, path in partition.documents:
            if run:
                if catalog not in current:
                    marker = f"{root}/{catalog}/CURRENT"
                    known = fs.get_file_info(marker).type == pafs.FileType.File
                    current[catalog] = fs.open_input_stream(marker).read().decode() if known else ""
                if current[catalog] != run:
                    continue
            with fs.open_input_stream(path) as source:
                data = source.read()
            for row in document_rows(data):
                yield catalog, file, file_ord, *row


def document_rows(data: bytes) -> Iterator[tuple[str | None, int, str | None, int, str | None, str | None]]:
    """(namespace, ns_ord, entity_id, entity_ord, attrs, error) for each entity of a document."""
    try:
        document = yaml.load(data, Loader=_Loader)
    except (yaml.YAMLError, UnicodeDecodeError, ValueError) as e:
        yield None, 0, None, 0, None, f"{type(e).__name__}: {e}"
        return
    if document is None:
        return
    if not isinstance(document, dict):
        yield None, 0, None, 0, None, "the document is no mapping"
        return
    for i, (namespace, value) in enumerate(document.items()):
        entities = value.items() if isinstance(value, dict) and value else [(None, value)]
        for j, (entity_id, attrs) in enumerate(entities):
            yield (str(namespace), i, None if entity_id is None else str(entity_id), j,
                   json.dumps(attrs, ensure_ascii=False, default=str), None)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents below ``root`` by the data source ``yaml_documents``."""
    spark.dataSource.register(YamlDocuments)
    return spark.read.format("yaml_documents").load(root)
