"""Every field of every entity kind, from sheet cells to entities and from entities to sheet cells, with literal values."""

from __future__ import annotations

import pytest

from rackbook.operators import exporters as X
from rackbook.operators import importers as I
from rackbook.operators.sheets import canonical_rows
from rackbook.plans import jobs
from tests.helpers import entities, sheet

IMPORTS = {
    "regions": (I.import_regions, "Регионы", {"ID Региона": " x.r 1 ", "Наименование": "North\tside", "Описание": "n/a"},
                {"id": "x.r1", "title": "North side", "description": None, "external_id": "r1"}),
    "zones": (I.import_zones, "AZ", {"ID AZ": "x.az1", "Наименование": "Zone", "Описание": "d", "Поставщик": "V", "Регион": "x. r1"},
              {"id": "x.az1", "title": "Zone", "description": "d", "external_id": "az1", "vendor": "V", "region": "x.r1"}),
    "datacenters": (I.import_datacenters, "DC", {"ID DC": "x.dc.01", "Наименование": "T", "Описание": "D", "Поставщик": "V", "Tier": "3", "Тип": "own",
                                                 "Кол-во стоек": "12", "Адрес": "A, 1", "Форма владения": "F", "AZ": "x.az1"},
                    {"id": "x.dc.01", "address": "A, 1", "availabilityzone": "x.az1", "description": "D", "external_id": "01", "ownership": "F",
                     "rack_qty": "12", "tier": "3", "title": "T", "type": "own", "vendor": "V"}),
    "offices": (I.import_offices, "Офисы", {"ID Офиса": "x.office.hq", "Наименование": "HQ", "Описание": None, "Адрес": "B", "Регион": "x.r1"},
                {"id": "x.office.hq", "title": "HQ", "description": None, "external_id": "hq", "address": "B", "region": "x.r1"}),
    "segments": (I.import_segments, "Сегменты", {"ID сетевые сегмента/зоны": "x.s1", "Наименование": "S", "Описание": "d", "Расположение": "x.dc.01, x.dc.02",
                                                 "Зона": "DMZ"},
                 {"id": "x.s1", "title": "S", "description": "d", "location": "x.dc.01", "zone": "DMZ"}),
    "kb_services": (I.import_kb_services, "Сервисы КБ", {"ID КБ сервиса": "x.kb", "Название": "Guard", "Описание": "d", "Статус": "on", "Технология": "T",
                                                         "Название ПО": "P", "Tag": "g", "Подключенные сети": "- x.n2\n- x.n1; x.n2"},
                    {"id": "x.kb", "title": "Guard", "description": "d", "status": "on", "technology": "T", "software_name": "P", "tag": "g",
                     "network_connection": ["x.n2", "x.n1", "x.n2"]}),
}


@pytest.mark.parametrize("name", IMPORTS)
def test_imported_fields(spark, name):
    run, sheet_name, cells, want = IMPORTS[name]
    found = run(canonical_rows(sheet(spark, sheet_name, list(cells), [list(cells.values())]))).collect()
    assert sorted(r["dialect"] for r in found) == ["v1", "v2"]
    assert all({c: r[c] for c in want} == want for r in found)


def test_components_of_known_classes_are_imported_and_replace_devices(spark):
    headers = ["Идентификатор", "Наименование", "Описание", "Класс", "Тип", "Сети", "Сегмент", "Локация"]
    rows = canonical_rows(sheet(spark, "Компоненты", headers, [
        ["x.d1", "from components", "d", "Network Device", "router", "x.n1", "x.s1", "x.dc.01"], ["x.ns", "N", None, "K8s Namespace", None, None, None, None],
        ["x.srv", "S", None, "Server", None, None, None, None]]).unionByName(
        sheet(spark, "Сетевые устройства", ["ID Устройства", "Наименование", "Тип"], [["x.d1", "from devices", "switch"], ["x.d2", None, None]],
              sheet_ord=1, first_row_id=10)))
    components = I.import_components(rows)
    assert {(r["kind"], r["entity_id"], r["title"], r["type"], tuple(r["network_connection"]), r["segment"], r["location"]) for r in components.collect()} == {
        ("components.network", "x.d1", "from components", "router", ("x.n1",), "x.s1", "x.dc.01"), ("k8s_namespace", "x.ns", "N", None, (), None, None)}
    devices = I.overlay_devices(I.import_devices(rows, ("v1",)), components).collect()
    assert {(r["entity_id"], r["title"], r["type"]) for r in devices} == {("x.d1", "from components", "router"), ("x.d2", "x.d2", None)}


S, C = "seaf.company.ta.services.", "seaf.company.ta.components."
EXPORTS = [
    (S + "dc_regions", '{"title":"T","description":"D"}', "Регионы", ["x", "T", "D"]),
    (S + "dc_azs", '{"title":"T","vendor":"V","region":"R"}', "AZ", ["x", "T", None, "V", "R"]),
    (S + "dcs", '{"title":"T","description":"D","vendor":"V","tier":3,"type":"own","rack_qty":"12","address":"A","ownership":"F","availabilityzone":"Z"}',
     "DC", ["x", "T", "D", "V", "3", "own", "12", "A", "F", "Z"]),
    (S + "dc_offices", '{"title":"T","address":"A","region":"R"}', "Офисы", ["x", "T", None, "A", "R"]),
    (S + "network_segments", '{"title":"T","sber":{"location":"L","zone":"Z"}}', "Сегменты", ["x", "T", None, "L", "Z"]),
    (S + "networks", '{"title":"T","type":"LAN","vlan":7,"VRF":"v","provider":"","sber":{"provider":"P"},"lan_type":"w","ipnetwork":"10.0.0.0/8",'
     '"location":["b","a",""],"segment":"s"}', "Сети", ["x", "T", None, "LAN", "7", "v", "P", "w", "10.0.0.0/8", None, "a, b", "s"]),
    (C + "networks", '{"title":"T","realization_type":"V","type":"t","model":"M","purpose":"P","address":"A","description":"D","segment":"s",'
     '"network_connection":["n2","n1","n1"],"location":"gone"}', "Сетевые устройства", ["x", "T", "V", "t", "M", "P", "A", "D", "s", "n1, n1, n2"]),
    (S + "kbs", '{"title":"gone","tag":"g","description":"D","technology":"T","software_name":"P","status":"on","network_connection":"n1"}',
     "Сервисы КБ", ["x", "g", "D", "T", "P", "on", "n1"]),
    (S + "backups", '{"title":"T","network_connection":["a.dc01.n"],"service_type":"s"}', "Тех. сервисы", ["x", "T", None, "a.dc01.n", "a.dc.01", "Backup", None, None]),
    (C + "servers", '{"title":"T","device_type":"blade","location":["l"],"subnets":["n"],"segment":"s"}', "Компоненты",
     ["x", "T", None, "Server", "blade", "l", "n", "s"]),
    (S + "logical_links", '{"description":"D","source":"a","target":["c","b"],"direction":"both"}', "Связи", ["x", "D", "Logical Link", "a", "b, c", "both", ""]),
    (S + "stands", '{"title":"T"}', "Стенды и окружения", ["x", "T", None, "Stand"]),
    ("seaf.ta.reverse.cloud.vms", '{"id":"i","name":"N","type":"t","vpc_id":"v","az":"z","subnets":["b","a"],"description":"D"}', "Reverse",
     ["cloud.vms", "x", "N", "t", "v", "z", "a, b", "D"]),
]


@pytest.mark.parametrize("namespace,attrs,sheet_name,values", EXPORTS, ids=[e[2] for e in EXPORTS])
def test_exported_fields(spark, namespace, attrs, sheet_name, values):
    tagged = jobs.export_tagged(entities(spark, [("a.yaml", namespace, "x", attrs)]), "v2_full")
    assert [(r["sheet"], r["values"]) for r in X.sheet_rows(tagged, "v2_full").collect()] == [(sheet_name, values)]


def test_each_profile_knows_its_own_namespaces(spark):
    rows = entities(spark, [("a.yaml", ns, ns, "{}") for ns in (
        "seaf.ta.services.dc", "seaf.company.ta.services.dcs", "seaf.ta.services.dcs", "seaf.ta.reverse.x", "seaf.company.ta.components.k8s_hpa", "imports")])
    assert {(r["entity_row_id"], r["profile"], r["kind"]) for r in X.resolve_kinds(rows).collect()} == {
        (1, "v1", "dc"), (2, "v2_basic", "dc"), (2, "v2_full", "dc"), (3, "v2_full", "dc"), (4, "v2_full", "reverse"), (5, "v2_basic", "k8s_hpa")}
