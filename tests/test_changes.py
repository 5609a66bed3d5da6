"""Networks, histories and impact against plain computations over small made-up tables."""

from __future__ import annotations

import datetime as dt
import ipaddress
import json
import random
from itertools import combinations

from pyspark.sql import functions as F

from rackbook import queries, registry
from rackbook.operators import changes, impact, networks
from rackbook.plans import jobs
from tests.helpers import entities as entity_rows

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2026, 1, 4, 23, 0)  # a Sunday evening


def as_set(df) -> set:
    rows = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def made_up_networks() -> list[tuple]:
    r = random.Random(5)
    out = [(r.choice("ab"), r.choice([None, "v", "V"]), f"n{i:02}", f"10.{r.randint(0, 1)}.{r.randint(0, 3)}.{r.choice([0, 64, 129])}/{r.randint(8, 32)}")
           for i in range(60)]
    return out + [("a", "v", f"x{i}", t) for i, t in enumerate([
        None, "", "0.0.0.0/0", "10.0.0.0/33", "10.0.0.256/8", "010.0.0.0/8", "10.0.0.0 /8", "10.0.0.0/08", "10.0.0.0/8\n", "255.255.255.255/32"])]


def network_of(text):
    address, _, bits = (text or "").partition("/")
    try:
        plain = str(ipaddress.IPv4Address(address)) == address and str(int(bits)) == bits
        return ipaddress.ip_network(text, strict=False) if plain else None
    except ValueError:
        return None


def test_overlapping_networks_equal_all_pairs_compared(spark):
    rows = made_up_networks()
    want = set()
    for a, b in combinations(sorted(rows, key=lambda r: r[2]), 2):
        x, y = network_of(a[3]), network_of(b[3])
        if a[:2] == b[:2] and x and y and x.overlaps(y):
            want.add((*a[:2], a[2], b[2], a[3], b[3]))
    got = as_set(networks.overlapping_networks(spark.createDataFrame(rows, "catalog string, vrf string, id string, ipnetwork string")))
    assert len(want) > 50 and got == want


def test_device_addresses_are_found_in_the_narrowest_networks(spark):
    rows = made_up_networks()
    devices = [(c, f"d{c}{i}", t, ["n03", "n10", "x2"][:i % 4]) for c in "ab" for i, t in enumerate(
        ["10.0.1.64", "10.1.3.129", "10.0.0.1", "11.0.0.1", "10.0.0", "10.0.0.1/32", " 10.0.0.1", "10.1.2.70"])] + [("a", "none", None, [])]
    want = set()
    for catalog, device, text, connected in devices:
        if text is None:
            continue
        try:
            address = ipaddress.IPv4Address(text)
        except ValueError:
            want.add((catalog, device, text, (), "invalid"))
            continue
        held = [(n.prefixlen, i) for c, _, i, t in rows if c == catalog and (n := network_of(t)) and address in n]
        narrow = max((bits for bits, _ in held), default=None)
        status = "connected" if {i for _, i in held} & set(connected) else "elsewhere" if held else "unknown"
        want.add((catalog, device, text, tuple(sorted(i for bits, i in held if bits == narrow)), status))
    got = networks.locate_device_addresses(
        spark.createDataFrame(devices, "catalog string, entity_id string, address string, network_connection array<string>"),
        spark.createDataFrame(rows, "catalog string, vrf string, id string, ipnetwork string"))
    assert as_set(got) == want


ARCHIVE = "snapshot_row_id long, catalog string, loaded_at timestamp_ntz, file string, namespace string, entity_id string, attrs string"


def made_up_archive() -> list[tuple]:
    """Entities that come, go, change, return and stand in several documents; replays; an empty snapshot."""
    r, out = random.Random(3), []
    for catalog in ("a", "b"):
        for s in range(9):
            at = T0 + DAY * s * 3 + dt.timedelta(hours=s == 0)
            out.append((len(out), catalog, at, "root.yaml", "imports", None, "[]"))
            for e in range(6 if s != 4 else 0):
                for file in r.sample(["x.yaml", "y.yaml"], r.choice([0, 1, 1, 2])):
                    out.append((len(out), catalog, at, file, "ns", f"e{e}", r.choice(['{"a":1,"b":2}', '{"b": 2, "a": 1}', '{"a":null}', "{}", "no json", None])))
    return out + out[5:9]


def contents(rows) -> dict:
    """The entities of each snapshot, each as its last document has it."""
    out = {(r[1], r[2]): {} for r in rows}
    for r in sorted(rows, key=lambda r: (r[3], r[0])):
        if r[4] and r[5]:
            out[r[1], r[2]][r[4], r[5]] = r[6]
    return out


def parsed(text):
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return ("text", text)


def test_history_gives_back_every_snapshot(spark):
    rows = made_up_archive()
    history = changes.entity_history(spark.createDataFrame(rows, ARCHIVE)).collect()
    for (catalog, t), held in contents(rows).items():
        valid = {(h["namespace"], h["entity_id"]): parsed(h["attrs"]) for h in history
                 if h["catalog"] == catalog and h["valid_from"] <= t and (h["valid_to"] is None or h["valid_to"] > t)}
        assert valid == {k: parsed(v) for k, v in held.items()}
    for a, b in combinations(history, 2):  # versions are as long as they can be
        if a[:3] == b[:3] and parsed(a["attrs"]) == parsed(b["attrs"]):
            assert a["valid_to"] != b["valid_from"] and b["valid_to"] != a["valid_from"]


def test_growth_adds_up_the_differences_of_snapshots(spark):
    rows = made_up_archive() + [(999, "once", T0, "x", "ns", "e", "{}")]
    want: dict = {}
    held = contents(rows)
    for catalog in ("a", "b"):
        times = sorted(t for c, t in held if c == catalog)
        for before, t in zip(times, times[1:]):
            old, new = held[catalog, before].keys(), held[catalog, t].keys()
            n = want.setdefault((catalog, (t - DAY * t.weekday()).date()), [0, 0])
            n[0] += len(new - old)
            n[1] += len(old - new)
    assert as_set(changes.catalog_growth(spark.createDataFrame(rows, ARCHIVE))) == {(*k, *n) for k, n in want.items()}


def test_freshness_ignores_edits_that_were_taken_back(spark):
    at = lambda d: T0 + DAY * d
    files = [(i, "c", f"c/{i}.xlsx", at(d)) for i, d in enumerate([5, 5, 9, 5, 5])]
    saves = [(0, "s", at(1), "h"), (0, "s", at(3), "x"), (0, "s", at(5), "h"),  # taken back
             (1, "s", at(1), "h"), (1, "t", at(5), "h"),  # another name
             (2, "s", at(9), "h"), (4, "s", at(5), "h")]  # first saved after the import; never imported
    requests = [("c", "import", ["c/0.xlsx", "c/1.xlsx", "c/2.xlsx", "c/3.xlsx"], at(2)), ("c", "export", ["c/0.xlsx"], at(4)), ("d", "import", ["c/4.xlsx"], at(4))]
    got = changes.workbook_freshness(
        spark.createDataFrame(files, "file_id long, catalog string, path string, modified_at timestamp_ntz"),
        spark.createDataFrame(saves, "file_id long, sheet string, saved_at timestamp_ntz, content_hash string"),
        spark.createDataFrame(requests, "catalog string, action string, targets array<string>, requested_at timestamp_ntz"))
    assert {(r["file_id"], r["days_since_save"], r["last_import_at"], r["sheets_changed"]) for r in got.collect()} == {
        (0, 4, at(2), False), (1, 4, at(2), True), (2, 0, at(2), True), (3, 4, at(2), None), (4, 4, None, None)}


def test_preview_names_created_changed_and_deleted_entities(spark):
    imported = [("c", "v2", "dc", "same", '{"a":[1,{"x":1,"y":2}],"n":null}'), ("c", "v2", "dc", "new", "{}"),
                ("c", "v2", "dc", "changed", '{"a":"1","l":[1,2],"s":"x","gone":null}')]
    old = [(1, "a", "seaf.ta.services.dc", "same", '{"a": [1, {"y": 2, "x": 1}]}'), (1, "a", "seaf.company.ta.services.dcs", "old", "[]"),
           (1, "a", "seaf.ta.services.dc", "changed", '{"first": 1}'), (2, "a", "seaf.ta.services.dc", "changed", '{"a":1,"l":[2,1],"s":"x","extra":0}'),
           (1, "a", "unknown", "x", "{}"), (1, "a", "seaf.ta.services.dc", None, "[]")]
    entities = spark.createDataFrame([(i, c, f, o, ns, 0, e, 0, a) for i, (o, f, ns, e, a) in enumerate(old) for c in ("c", "without import")],
                                     "entity_row_id long, catalog string, file string, file_ord int, namespace string, ns_ord int, entity_id string, entity_ord long, attrs string")
    got = changes.import_preview(spark.createDataFrame(imported, "catalog string, dialect string, kind string, entity_id string, attrs string"), entities)
    assert as_set(got) == {("c", "v2", "dc", "same", "same", ()), ("c", "v2", "dc", "new", "create", ()), ("c", "v2", "dc", "old", "delete", ()),
                           ("c", "v2", "dc", "changed", "update", ("a", "extra", "l"))}


def test_a_service_in_one_zone_is_lost_with_it(spark):
    table = lambda rows, columns: spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split()))
    dcs = table([("c", "d1", "z"), ("c", "d2", "z"), ("c", "d3", "nowhere"), ("c", "d4", None), ("e", "d1", "z")], "catalog id availabilityzone")
    zones, regions = table([("c", "z", "r"), ("c", "z2", "lost")], "catalog id region"), table([("c", "r")], "catalog id")
    services = spark.createDataFrame([("c", "backup", "both", ["d1", "d2", "d1"]), ("c", "backup", "wide", ["d1", "office"]), ("c", "cluster", "far", ["d3"]),
                                      ("c", "cluster", "none", [])], "catalog string, kind string, id string, location array<string>")
    assert as_set(impact.outage_impact(dcs, zones, regions, services)) == {
        ("c", "dc", "d1", "backup", "both", "degraded"), ("c", "dc", "d2", "backup", "both", "degraded"), ("c", "az", "z", "backup", "both", "lost"),
        ("c", "region", "r", "backup", "both", "lost"), ("c", "dc", "d1", "backup", "wide", "degraded"), ("c", "az", "z", "backup", "wide", "degraded"),
        ("c", "region", "r", "backup", "wide", "degraded"), ("c", "dc", "d3", "cluster", "far", "lost")}


def test_uses_are_found_at_any_depth_but_not_in_names(spark):
    odd = 'q"\\: x'
    attrs = [("u", json.dumps({"a": ["t", {"t": "t2", "x": {"y": [odd]}}], "t": "part t", "self": "u", "n": 1})), ("u", '{"a": "t"}'), ("t", '{"b": "u"}'),
             ("t2", None), (odd, "[]"), ("1", "{}"), ("long", json.dumps({"d": "я" * 100_000, "to": "t"}))]
    rows = spark.createDataFrame([("c", f"f{i}", "ns", e, a) for i, (e, a) in enumerate(attrs)] + [("other", "f", "ns", "v", '{"a":"t"}')],
                                 "catalog string, file string, namespace string, entity_id string, attrs string")
    assert as_set(impact.where_used(rows)) == {
        ("c", "t", "ns", "u", "a", ("f0", "f1")), ("c", "t2", "ns", "u", "a", ("f0",)), ("c", odd, "ns", "u", "a", ("f0",)),
        ("c", "u", "ns", "t", "b", ("f2",)), ("c", "t", "ns", "long", "to", ("f6",))}


def test_switching_dialects_names_what_is_lost(spark):
    v1, v2 = "seaf.ta.services.", "seaf.company.ta.services."
    rows = [("a.yaml", v1 + "dc_region", "x.r1", '{"title":"North","description":null,"external_id":"r1"}'),
            ("a.yaml", v1 + "kb", "x.kb1", '{"title":"lost","tag":"t","network_connection":["x.n2","x.n1"]}'),
            ("a.yaml", v1 + "logical_link", "x.l1", '{"source":"x.r1"}'),
            ("a.yaml", v1 + "software", "x.s1", '{"title":"S","own":1}'),
            ("a.yaml", v2 + "dc_offices", "x.o1", '{"title":"old"}'), ("b.yaml", v2 + "dc_offices", "x.o1", '{"title":"new  text","region":"x.r1"}'),
            ("b.yaml", v2 + "stands", "x.st", "{}"), ("b.yaml", "other", "x", "{}")]
    assert as_set(jobs.dialect_switch_losses(entity_rows(spark, rows))) == {
        ("c1", "v1_to_v2", "dc_region", "x.r1", "dc_region", ()), ("c1", "v1_to_v2", "kb", "x.kb1", "kb", ("title",)),
        ("c1", "v1_to_v2", "logical_link", "x.l1", None, ()), ("c1", "v1_to_v2", "software", "x.s1", "compute_service", ("own",)),
        ("c1", "v2_to_v1", "office", "x.o1", "office", ("title",)), ("c1", "v2_to_v1", "stand", "x.st", None, ())}


def test_merged_edits_keep_both_sides_and_name_conflicts(spark):
    old = {"title": "t", "vendor": "v", "region": "r", "description": "d", "own": 1}
    by_hand = {"title": "hand", "vendor": "v", "region": "hand", "own": [2, 1], 'odd "name"': {"b": None, "a": "я"}}
    in_book = {"title": "t", "vendor": "book", "region": "book", "description": None, "external_id": "new"}
    text = lambda **v: json.dumps(v, ensure_ascii=False)
    zones = "seaf.company.ta.services.dc_azs"
    archive = [(1, "c", T0, "a", zones, "z", text(title="too old")), (2, "c", T0 + DAY, "a", zones, "z", text(title="first copy")), (3, "c", T0 + DAY, "b", zones, "z", text(**old)),
               (4, "c", T0 + DAY, "a", zones, "gone", text(title="t", own=1)), (5, "no import", T0, "a", zones, "z", "{}"), (6, "c", T0 + DAY, "a", zones, "lost", text(title="t"))]
    hand = [("a", zones, "z", text(**by_hand)), ("a", zones, "gone", text(title="t", own=1)), ("a", zones, "lost", text(title="changed")),
            ("a", "seaf.ta.services.stand", "s", text(title="no import writes stands"))]
    book = [("c", "dc_az", "z", text(**in_book)), ("c", "dc_az", "added", text(title="A")), ("c", "dc_az", "empty", text(title=None)), ("no snapshot", "dc_az", "z", text(title="A"))]
    got = changes.merge_edits(spark.createDataFrame(archive, ARCHIVE), entity_rows(spark, hand, "c"),
                              spark.createDataFrame(book, "catalog string, kind string, entity_id string, attrs string"), registry.V2_IMPORTED_ATTRIBUTES).collect()
    assert {(*r[:3], tuple(r["conflicts"])): json.loads(r["attrs"]) for r in got} == {
        ("c", "dc_az", "z", ("region",)): {"title": "hand", "vendor": "book", "region": "hand", "external_id": "new", "own": [2, 1], 'odd "name"': {"a": "я", "b": None}},
        ("c", "dc_az", "gone", ()): {"own": 1},  # no longer in the workbook, which never held ``own``
        ("c", "dc_az", "lost", ("title",)): {"title": "changed"}, ("c", "dc_az", "added", ()): {"title": "A"}}


def test_an_import_writes_only_the_attributes_listed_for_it(spark, odd):
    imported = queries.imported_entities(spark, odd, "v2")
    found = imported.select("kind", F.explode(F.expr("json_object_keys(attrs)")).alias("name")).distinct().collect()
    by_kind = {r["kind"]: {x["name"] for x in found if x["kind"] == r["kind"]} for r in found}
    assert by_kind == {kind: set(names) for kind, names in registry.V2_IMPORTED_ATTRIBUTES.items()}
