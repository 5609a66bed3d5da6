"""Catalog analytics checked against brute-force versions on small built inputs."""

from __future__ import annotations

import json
import os
from collections import deque

from pyspark.sql import functions as F

from rackbook.operators import analytics as AN
from rackbook.operators import exporters as X
from rackbook.sources.tables import catalog_entities, once
from rackbook.operators.sheets import canonical_rows, require_id
from tests.helpers import entities

V2_LOGICAL = "seaf.company.ta.services.logical_links"
V1_NETWORK = "seaf.ta.services.network_link"


def _bfs(edges: set[tuple[str, str, str]]) -> set[tuple[str, str, str, int]]:
    out = set()
    by_src: dict[tuple[str, str], set[str]] = {}
    for c, s, d in edges:
        by_src.setdefault((c, s), set()).add(d)
    for c, s in by_src:
        seen: dict[str, int] = {}
        queue = deque((d, 1) for d in by_src[(c, s)])
        while queue:
            node, h = queue.popleft()
            if node in seen:
                continue
            seen[node] = h
            for nxt in by_src.get((c, node), ()):
                if nxt not in seen:
                    queue.append((nxt, h + 1))
        out |= {(c, s, n, h) for n, h in seen.items()}
    return out


def test_link_reachability_matches_bfs(spark):
    items = [
        ("links.yaml", V2_LOGICAL, "l1", json.dumps({"source": "a", "target": ["b", "c"]})),
        ("links.yaml", V2_LOGICAL, "l2", json.dumps({"source": "b", "target": "d"})),   # a string target
        ("links.yaml", V2_LOGICAL, "l3", json.dumps({"source": "d", "target": ["a"]})),  # closes a cycle
        ("links.yaml", V2_LOGICAL, "l4", json.dumps({"source": "e", "target": []})),     # no edge
        ("links.yaml", V2_LOGICAL, "l5", json.dumps({"source": "f", "target": None})),   # no edge
        ("net.yaml", V1_NETWORK, "n1", json.dumps({"source": "c", "target": ["g", "g"]})),
        ("net.yaml", V1_NETWORK, "n2", json.dumps({"source": "g", "target": ["g"]})),    # self-loop
    ]
    df = entities(spark, items).unionByName(entities(spark, items[:2], catalog="c2"))
    got = {tuple(r) for r in AN.link_reachability(X.tag_kinds(X.with_variant(df)))
           .select("catalog", "source", "reachable", "hops").collect()}
    edges = {("c1", "a", "b"), ("c1", "a", "c"), ("c1", "b", "d"), ("c1", "d", "a"), ("c1", "c", "g"),
             ("c1", "g", "g"), ("c2", "a", "b"), ("c2", "a", "c"), ("c2", "b", "d")}
    assert got == _bfs(edges)
    assert ("c1", "a", "a", 3) in got and ("c1", "g", "g", 1) in got


def test_approx_distinct_ids_within_five_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = canonical_rows(spark.read.parquet(f"{base}/sheet_rows.parquet"))
    exact = {(r["catalog"], r["sheet"]): r["n"] for r in require_id(rows).groupBy("catalog", "sheet")
             .agg(F.countDistinct("id").alias("n")).collect()}
    approx = {(r["catalog"], r["sheet"]): r["approx_ids"] for r in AN.approx_distinct_ids(rows).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, n, approx[k])
        if n == 1:
            assert approx[k] == 1


def test_dialect_mix_counts_every_entity_once(spark, data_root):
    base = os.path.join(data_root, "odd")
    ents = catalog_entities(spark, base).filter(F.col("entity_id").isNotNull() & F.col("namespace").isNotNull())
    total = AN.dialect_mix(once(spark.read.parquet(f"{base}/catalog_entities.parquet"), "entity_row_id")) \
        .agg(F.sum("n")).first()[0]
    assert total == ents.count()
