"""Declarative registry of the catalog model.

Everything that differs between the two document dialects, the sheet layouts and
the vocabularies lives here as plain data.  Operators read these tables; they are
small and of fixed size, so joins against them are always broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

# Prefixes of the two dialects' namespaces.
V1_PREFIX = "seaf.ta."
V2_PREFIX = "seaf.company.ta."
REVERSE_PREFIX = "seaf.ta.reverse."


@dataclass(frozen=True)
class Kind:
    name: str
    v1_suffix: str
    v2_suffix: str
    sheet: str
    label: str | None


# The 27 entity kinds: (kind, v1 suffix, v2 suffix, sheet, class label).
KINDS: tuple[Kind, ...] = (
    Kind("dc_region", "services.dc_region", "services.dc_regions", "Регионы", None),
    Kind("dc_az", "services.dc_az", "services.dc_azs", "AZ", None),
    Kind("dc", "services.dc", "services.dcs", "DC", None),
    Kind("office", "services.office", "services.dc_offices", "Офисы", None),
    Kind("network_segment", "services.network_segment", "services.network_segments", "Сегменты", None),
    Kind("network", "services.network", "services.networks", "Сети", None),
    Kind("kb", "services.kb", "services.kbs", "Сервисы КБ", None),
    Kind("components.network", "components.network", "components.networks", "Сетевые устройства", "Network Device"),
    Kind("compute_service", "services.compute_service", "services.compute_services", "Тех. сервисы", "Compute Service"),
    Kind("cluster", "services.cluster", "services.clusters", "Тех. сервисы", "Cluster"),
    Kind("monitoring", "services.monitoring", "services.monitorings", "Тех. сервисы", "Monitoring"),
    Kind("backup", "services.backup", "services.backups", "Тех. сервисы", "Backup"),
    Kind("software", "services.software", "services.softwares", "Тех. сервисы", "Software"),
    Kind("storage", "services.storage", "services.storages", "Тех. сервисы", "Storage"),
    Kind("cluster_virtualization", "services.cluster_virtualization", "services.cluster_virtualizations", "Тех. сервисы", "Cluster Virtualization"),
    Kind("k8s", "services.k8s", "services.k8s", "Тех. сервисы", "K8s Cluster"),
    Kind("k8s_deployment", "services.k8s_deployment", "services.k8s_deployments", "Тех. сервисы", "Deployment"),
    Kind("logical_link", "services.logical_link", "services.logical_links", "Связи", "Logical Link"),
    Kind("network_link", "services.network_link", "services.network_links", "Связи", "Network Link"),
    Kind("stand", "services.stand", "services.stands", "Стенды и окружения", "Stand"),
    Kind("environment", "services.environment", "services.environments", "Стенды и окружения", "Environment"),
    Kind("server", "components.server", "components.servers", "Компоненты", "Server"),
    Kind("hw_storage", "components.hw_storage", "components.hw_storages", "Компоненты", "HW Storage"),
    Kind("user_device", "components.user_device", "components.user_devices", "Компоненты", "User Device"),
    Kind("k8s_node", "components.k8s_node", "components.k8s_nodes", "Компоненты", "K8s Node"),
    Kind("k8s_namespace", "components.k8s_namespace", "components.k8s_namespaces", "Компоненты", "K8s Namespace"),
    Kind("k8s_hpa", "components.k8s_hpa", "components.k8s_hpas", "Компоненты", "K8s HPA"),
)
KIND_BY_NAME = {k.name: k for k in KINDS}

TECH_SERVICE_KINDS = ("compute_service", "cluster", "monitoring", "backup", "software", "storage",
                      "cluster_virtualization", "k8s", "k8s_deployment")
COMPONENT_KINDS = ("server", "hw_storage", "user_device", "k8s_node", "k8s_namespace", "k8s_hpa")
LINK_KINDS = ("logical_link", "network_link")
STAND_KINDS = ("stand", "environment")

# Attributes that a dialect-2 import can write, by kind; documents may hold others, added by hand.
_SERVICE = ("title", "description", "location", "network_connection", "availabilityzone")
V2_IMPORTED_ATTRIBUTES = {
    "dc_region": ("description", "external_id", "title"),
    "dc_az": ("description", "external_id", "region", "title", "vendor"),
    "dc": ("address", "availabilityzone", "description", "external_id", "ownership", "rack_qty", "tier", "title", "type", "vendor"),
    "office": ("address", "description", "external_id", "region", "title"),
    "network_segment": ("title", "description", "sber"),
    "network": ("title", "description", "type", "location", "segment", "vlan", "ipnetwork", "lan_type", "wan_ip", "provider", "VRF"),
    "kb": ("title", "description", "status", "technology", "software_name", "tag", "network_connection"),
    "components.network": ("title", "realization_type", "type", "network_connection", "segment", "model", "purpose", "address",
                           "description", "location"),
    "compute_service": (*_SERVICE, "service_type"),
    "cluster": (*_SERVICE, "service_type", "reservation_type"),
    "monitoring": (*_SERVICE, "role", "ha", "monitored_services"),
    "backup": (*_SERVICE, "path", "backed_up_services"),
}

# Export profiles and the kinds each one registers.
EXPORT_PROFILES = ("v1", "v2_basic", "v2_full")
PROFILE_DIALECT = {"v1": "v1", "v2_basic": "v2", "v2_full": "v2"}


def namespace_rows() -> list[tuple[str, str, str, str | None]]:
    """(profile, namespace, kind, label) for every registered spelling.

    v1 reads ``seaf.ta.`` + v1 suffix.  v2_basic reads ``seaf.company.ta.`` + v2 suffix
    (its HPA is spelled without the final ``s``).  v2_full reads the v2 names and the
    ``seaf.ta.`` + v2 suffix aliases; the reverse family matches by prefix elsewhere.
    """
    rows = []
    for k in KINDS:
        rows.append(("v1", V1_PREFIX + k.v1_suffix, k.name, k.label))
        basic_suffix = "components.k8s_hpa" if k.name == "k8s_hpa" else k.v2_suffix
        rows.append(("v2_basic", V2_PREFIX + basic_suffix, k.name, k.label))
        rows.append(("v2_full", V2_PREFIX + k.v2_suffix, k.name, k.label))
        rows.append(("v2_full", V1_PREFIX + k.v2_suffix, k.name, k.label))
    return sorted(set(rows))


def any_dialect_namespace_rows() -> list[tuple[str, str, str | None]]:
    """(namespace, kind, label) for every spelling of a kind in either dialect.

    This is what the exporters accept: the v1 name, the v2 name and the
    ``seaf.ta.`` + v2 suffix alias.
    """
    rows = set()
    for k in KINDS:
        rows.add((V1_PREFIX + k.v1_suffix, k.name, k.label))
        rows.add((V2_PREFIX + k.v2_suffix, k.name, k.label))
        rows.add((V1_PREFIX + k.v2_suffix, k.name, k.label))
    return sorted(rows)


def dialect_namespace(kind: str, dialect: str) -> str:
    k = KIND_BY_NAME[kind]
    return V1_PREFIX + k.v1_suffix if dialect == "v1" else V2_PREFIX + k.v2_suffix


# Output document names that differ from ``<kind>.yaml``.
DOCUMENT_NAMES = {
    "v1": {"office": "office.yaml", "components.network": "components_network.yaml"},
    "v2": {"office": "dc_office.yaml", "components.network": "network_component.yaml"},
}
MANIFEST_NAME = {"v1": "root.yaml", "v2": "_root.yaml"}

# ---------------------------------------------------------------------------
# Workbook side
# ---------------------------------------------------------------------------

# Canonical sheets in conversion order.
CANONICAL_SHEETS = ("Регионы", "AZ", "DC", "Офисы", "Сегменты", "Сети", "Сетевые устройства",
                    "Компоненты", "Сервисы КБ", "Тех. сервисы")
SHEET_ORDER = {s: i for i, s in enumerate(CANONICAL_SHEETS)}

# Alternative sheet spellings -> canonical sheet.
SHEET_ALIASES = {"Tech Services": "Тех. сервисы", "??????? ??????????": "Сетевые устройства"}

# Structure contract: sheet -> (mandatory headers, optional headers).  Dialect 2 does
# not recognise the components sheet.
SHEET_CONTRACT = {
    "Регионы": (["ID Региона"], ["Наименование", "Описание"]),
    "AZ": (["ID AZ"], ["Наименование", "Описание", "Регион", "Поставщик"]),
    "DC": (["ID DC"], ["Наименование", "Описание", "Адрес", "AZ", "Кол-во стоек", "Tier"]),
    "Офисы": (["ID Офиса"], ["Наименование", "Описание", "Адрес", "Регион"]),
    "Сегменты": (["ID сетевые сегмента/зоны"], ["Наименование", "Описание", "Расположение", "Зона"]),
    "Сети": (["ID Network"], ["Наименование", "Описание", "Тип сети", "Расположение", "Сетевой сегмент/зона", "VLAN", "Адрес сети"]),
    "Сетевые устройства": (["ID Устройства"], ["Наименование", "Тип устройства", "Расположение", "Подключенные сети", "Описание", "IP адрес"]),
    "Сервисы КБ": (["ID КБ сервиса"], ["Название сервиса", "Описание", "Статус", "Технология", "Название ПО", "Подключенные сети"]),
    "Тех. сервисы": (["Идентификатор", "Класс"], ["Наименование", "Описание", "Тип сервиса", "Тип резервирования", "Подключен к сети", "ЦОД"]),
    "Компоненты": (["Идентификатор", "Класс"], ["Наименование", "Описание", "Тип", "Локация", "Сети", "Сегмент"]),
}
DIALECT_SHEETS = {"v1": CANONICAL_SHEETS, "v2": tuple(s for s in CANONICAL_SHEETS if s != "Компоненты")}

# Fields read under two header spellings: field -> (preferred header, alternative).
HEADER_ALTERNATIVES = {
    "network_segment": ("Сетевой сегмент/зона(ID)", "Сетевой сегмент/зона"),
    "lan_type": ("Тип сети (проводная, беспроводная)", "Тип LAN"),
    "vrf": ("VRF  ", "VRF"),
    "device_id": ("ID Устройства", "ID ??????????"),
    "device_type": ("Тип устройства", "Тип"),
    "device_networks": ("Подключенные сети (список)", "Подключенные сети"),
    "device_segment": ("Расположение (ID сегмента/зоны)", "Сетевой сегмент/зона (ID)"),
    "service_networks": ("Подключен к сети", "Подключен к  сети"),
}

# The ID field of each sheet: a header, or a field of HEADER_ALTERNATIVES.
SHEET_ID_FIELD = {
    "Регионы": "ID Региона", "AZ": "ID AZ", "DC": "ID DC", "Офисы": "ID Офиса",
    "Сегменты": "ID сетевые сегмента/зоны", "Сети": "ID Network", "Сетевые устройства": "device_id",
    "Компоненты": "Идентификатор", "Сервисы КБ": "ID КБ сервиса", "Тех. сервисы": "Идентификатор",
}
ID_HEADERS = ("ID Региона", "ID AZ", "ID DC", "ID Офиса", "ID сетевые сегмента/зоны", "ID Network",
              "ID Устройства", "ID ??????????", "ID КБ сервиса", "Идентификатор")

# Kind of each non-service sheet, for counting.
SHEET_KIND = {"Регионы": "dc_region", "AZ": "dc_az", "DC": "dc", "Офисы": "office",
              "Сегменты": "network_segment", "Сети": "network", "Сетевые устройства": "components.network",
              "Сервисы КБ": "kb"}

# Component classes the v1 import converts: class label -> kind.
IMPORTED_COMPONENT_CLASSES = {"Network Device": "components.network", "K8s Namespace": "k8s_namespace",
                              "K8s HPA": "k8s_hpa"}

# ---------------------------------------------------------------------------
# Vocabularies
# ---------------------------------------------------------------------------

# The 13 allowed service types; the last one is the default.  Number 9 has two spaces.
SERVICE_TYPES = (
    "Управление ИТ-службой, ИТ-инфраструктурой и ИТ-активами (CMDB, ITSM и т.д.)",
    "Управление и автоматизацией (Ansible, Terraform, Jenkins и т.д.)",
    "Управление разработкой и хранения кода (Gitlab, Jira и т.д.)",
    "Управление сетевым адресным пространством (DHCP, DNS и т.д.)",
    "Виртуализация рабочих мест (ВАРМ и VDI)",
    "Шлюз, Балансировщик, прокси",
    "СУБД",
    "Распределенный кэш",
    "Интеграционная шина  (MQ, ETL, API)",
    "Файловый ресурс (FTP, NFS, SMB, S3 и т.д.)",
    "Инфраструктура удаленного доступа",
    "Коммуникации (АТС, Почта, мессенджеры, СМС шлюзы и т.д.)",
    "Серверы приложений и т.д.",
)
DEFAULT_SERVICE_TYPE = SERVICE_TYPES[-1]

# Service-type synonyms -> allowed value (matched exactly, not folded).
SERVICE_TYPE_SYNONYMS = {
    "Виртуализация": SERVICE_TYPES[0],
    "Управление облачной инфраструктурой": SERVICE_TYPES[0],
    "Управление конфигурациями": SERVICE_TYPES[1],
    "Системы управления сетевым адресным пространством (DHCP, DNS т.д.)": SERVICE_TYPES[3],
    "Реляционные СУБД": SERVICE_TYPES[6],
    "Файловое хранилище": SERVICE_TYPES[9],
    "Удаленный доступ": SERVICE_TYPES[10],
    "E-mail": SERVICE_TYPES[11],
    "Иное": SERVICE_TYPES[12],
    "Мониторинг": SERVICE_TYPES[12],
    "Логгирование": SERVICE_TYPES[12],
}

# Service types that decide the kind on their own.
MONITORING_TYPES = ("Мониторинг", "Логгирование")
BACKUP_TYPES = ("Резервное копирование", "Бекапирование и восстановление данных")
CLUSTER_RESERVATIONS = ("active-active", "active-passive", "n+1", "да")
V1_CLASS_KINDS = {"Software": "software", "Storage": "storage", "Monitoring": "monitoring", "Backup": "backup"}

# Latin look-alike letters and the Cyrillic letters they are folded to.
HOMOGLYPHS_LATIN = "CAEOPXy"
HOMOGLYPHS_CYRILLIC = "САЕОРХу"

# Text that reads as missing after cleaning, compared case-insensitively.
NA_WORDS = ("nan", "none", "null", "n/a", "na")
# Cell texts a spreadsheet reader treats as missing, matched exactly.
NA_CELL_TEXTS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                 "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

# ---------------------------------------------------------------------------
# Export side: sheet layouts and routing
# ---------------------------------------------------------------------------

# Output sheets and their headers, in output order.
EXPORT_SHEETS = {
    "Регионы": ["ID Региона", "Наименование", "Описание"],
    "AZ": ["ID AZ", "Наименование", "Описание", "Поставщик", "Регион"],
    "DC": ["ID DC", "Наименование", "Описание", "Поставщик", "Tier", "Тип", "Кол-во стоек", "Адрес", "Форма владения", "AZ"],
    "Офисы": ["ID Офиса", "Наименование", "Описание", "Адрес", "Регион"],
    "Сегменты": ["ID сетевые сегмента/зоны", "Наименование", "Описание", "Расположение", "Зона"],
    "Сети": ["ID Network", "Наименование", "Описание", "Тип сети", "VLAN", "VRF  ", "Провайдер",
             "Тип сети (проводная, беспроводная)", "Адрес сети", "WAN Адрес", "Расположение", "Сетевой сегмент/зона(ID)"],
    "Сетевые устройства": ["ID Устройства", "Наименование", "Тип реализации", "Тип", "Модель", "Назначение", "IP адрес",
                           "Описание", "Расположение (ID сегмента/зоны)", "Подключенные сети (список)"],
    "Сервисы КБ": ["ID КБ сервиса", "Tag", "Описание", "Технология", "Название ПО", "Статус", "Подключенные сети"],
    "Тех. сервисы": ["Идентификатор", "Наименование", "Описание", "Подключен к сети", "ЦОД", "Класс", "Тип сервиса", "Тип резервирования"],
    "Компоненты": ["Идентификатор", "Наименование", "Описание", "Класс", "Тип", "Локация", "Сети", "Сегмент"],
    "Связи": ["Идентификатор", "Описание", "Класс", "Источник", "Приемник", "Направление", "Сети"],
    "Стенды и окружения": ["Идентификатор", "Наименование", "Описание", "Класс"],
    "Reverse": ["Namespace", "ID", "Name", "Type", "VPC", "AZ", "Subnets", "Description"],
}
EXPORT_SHEET_ORDER = {s: i for i, s in enumerate(EXPORT_SHEETS)}
EMPTY_SHEET = "Empty"
EMPTY_HEADER = "Info"
EMPTY_VALUE = "No data"

# Routing rules in order: (rule, substring of the lower-cased workbook name, sheets).
# ``None`` as substring marks the exact-name rule of the technical-services sheet.
ROUTES = (
    ("reg", "reg", ("Регионы", "AZ", "DC", "Офисы")),
    ("seg", "seg", ("Сегменты", "Сети", "Сетевые устройства")),
    ("kb", "kb", ("Сервисы КБ",)),
    ("tech", "tech", ("Тех. сервисы",)),
    ("comp", "comp", ("Компоненты",)),
    ("link", "link", ("Связи",)),
    ("stand", "stand", ("Стенды и окружения",)),
    ("reverse", "reverse", ("Reverse",)),
)
# The last rule each profile applies.
LAST_ROUTE = {"v1": "link", "v2_basic": "tech", "v2_full": "reverse"}
# Exact workbook names that also receive the technical-services sheet.
TECH_EXACT_NAMES = {"v1": ("services.xlsx",), "v2_basic": ("services.xlsx",),
                    "v2_full": ("services.xlsx", "ta_services.xlsx")}

# ---------------------------------------------------------------------------
# Migration
# ---------------------------------------------------------------------------

# Namespaces renamed by the dialect migration (v1 -> v2); all others pass through.
MIGRATION_NAMESPACES = {
    "seaf.ta.services.dc_region": "seaf.company.ta.services.dc_regions",
    "seaf.ta.services.dc_az": "seaf.company.ta.services.dc_azs",
    "seaf.ta.services.dc": "seaf.company.ta.services.dcs",
    "seaf.ta.services.office": "seaf.company.ta.services.dc_offices",
    "seaf.ta.services.network_segment": "seaf.company.ta.services.network_segments",
    "seaf.ta.services.network": "seaf.company.ta.services.networks",
    "seaf.ta.services.kb": "seaf.company.ta.services.kbs",
    "seaf.ta.components.network": "seaf.company.ta.components.networks",
}
# Document names renamed by the migration (v1 -> v2).
MIGRATION_FILES = {"office.yaml": "dc_office.yaml", "components_network.yaml": "network_component.yaml"}
