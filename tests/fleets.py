"""Small input tables for tests. All names, notes and malformed values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from emberline.sources.schemas import SCHEMAS

Rows = Sequence[tuple]

LEXICON = [
    *((word, "O") for word in "the is near replaced and on".split()),
    *((word, "J") for word in "low small cracked".split()),
    *((word, "N") for word in "panel control".split()),
    ("acme", "P"),
]

NOTES = [
    "replaced",
    "low voltage",
    "The small ring is near the control panel.",
    "Cracked small LENS, low and low",
    "Swapped for ACME model BR-1; acme Big Horn",
    'tag reads "P" \\ br-1\r\nsecond line\tof the note',
    "café crème 電池 交換 🔥 Été 4100ES",
    "no\u00a0break space",
    "NULL",
    "  ",
    "",
    None,
]

CREATED = [
    "2010-03-01T08:00:00",
    "2014-06-01T23:59:59",
    "2014-06-02T00:00:00",
    "2020-12-31T23:30:00-05:00",
    "2020-12-31T23:30:00.123Z",
    "2021-03-14T02:30:00",
    "2020-02-29 10:00:00",
    "2024-05-31",
    "2024-06-01",
    "2099-01-01T00:00:00",
    "2020-01-01T24:00:00",
    "2020-01-01T00:00:00\n",
    " 2020-01-01T00:00:00",
    "2021-02-30T00:00:00",
    "0000-01-01T00:00:00",
    "03/14/2020",
    "２０２０-01-01",
    "",
    None,
]

TYPE_LABELS = [
    "Battery",
    " battery",
    "Horn/Strobe",
    "Horn / Strobe",
    "Fire Dept. Connection",
    "Smoke Detector",
]
EDGE_CASE_TYPE_LABELS = [
    "Smoke\tDetector",
    "Smöké Detector",
    "Batery",
    "Misc. Device",
    ".",
    " .",
    "/",
    " / ",
    "",
    None,
]
PLURAL_TYPES = [
    "batteries",
    "battery",
    "hornstrobes",
    "firedeptconnections",
    "smokedetectors",
]
EDGE_CASE_PLURAL_TYPES = [
    "Batteries",
    "tamperswitches",
    "maintamperswitches",
    "waterflowswitches",
    "bypass",
    "ss",
    "",
    None,
]
STATUSES = [
    "open",
    "OPEN ",
    "quoted",
    "resolved",
    " Resolved",
    "dismissed",
    "resolved\t",
    "",
    None,
]
MANUFACTURERS = [
    "Acme",
    "Acme",
    "ACME",
    " acme",
    "Acmé",
    "Bolt & Co",
    "Bolt-Co",
    "-",
    "",
    None,
]
MODELS = ["P", "P", "4100ES", "Duct", "duct", "BR-1", "", None]


def write_tables(folder: Path, **rows: Rows) -> Path:
    """Write each input table as a directory of Parquet files. Unspecified tables are empty."""
    for name in SCHEMAS:
        add_file(folder, name, rows.get(name, []))
    return folder


def add_file(folder: Path, table_name: str, rows: Rows) -> Path:
    """Append a Parquet part file to a table and return its path."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    records = [dict(zip(SCHEMAS[table_name].names, row, strict=True)) for row in rows]
    # Write to a hidden file and rename it atomically so a running stream never reads a partial file.
    temp_path = table_dir / ".arriving"
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name])), temp_path
    )
    return temp_path.rename(path)


def make_edge_case_fleet(seed: int) -> dict[str, list[tuple]]:
    """Generate random tables with nulls, duplicates, orphan rows, ties, name collisions and boundary timestamps."""
    rng = random.Random(seed)
    customer_names = [
        "Acme",
        "Acme",
        "Grand Total",
        "Café",
        "O'Neil",
        "Unlisted",
        "",
        None,
    ]
    building_names = ["HQ", "HQ", "hq ", "Annex", "Ａnnex", "🏢", "", None]
    tenant_names = ["Acme", "Acme", "CAFÉ ", "Grand Total", "Only Here", None]
    return {
        "customer_filter": [
            (name,)
            for name in [
                "Acme",
                "Acme",
                "Grand Total",
                "CAFE ",
                "Café",
                "Absent",
                "",
                None,
            ]
        ],
        "lexicon": LEXICON,
        "customers": list(enumerate(customer_names)),
        "buildings": [*enumerate(building_names), (50, "Never Inspected")],
        "tenants": [
            *((str(key), name) for key, name in enumerate(tenant_names)),
            ("unknown", "Acme"),
        ],
        **_make_inspection_history(rng),
        **_make_device_register(rng),
    }


def _random_timestamp(rng: random.Random) -> datetime | None:
    bounds = [
        (2019, 1, 1),
        (2021, 1, 1),
        (2023, 1, 1),
        (2023, 6, 1),
        (2023, 7, 1),
        (2024, 6, 1),
        (2021, 3, 14, 2, 30),
    ]
    draw = rng.random()
    if draw < 0.05:
        return None
    if draw < 0.5:
        offset = timedelta(
            days=rng.choice([0, 0, 3, 7, 30, -30]),
            microseconds=rng.choice([0, 0, -1, 1]),
        )
        return datetime(*rng.choice(bounds)) + offset
    return datetime(2017, 10, 1) + timedelta(hours=rng.randrange(7 * 365 * 24))


def _make_inspection_history(rng: random.Random) -> dict[str, list[tuple]]:
    def make_site() -> tuple[int | None, int | None]:
        building_id = rng.choice([0, 0, 0, 0, *range(9), None])
        return (
            rng.choice([*range(9), None])
            if rng.random() < 0.3
            else (building_id or 0) % 4
        ), building_id

    def make_deficiency() -> tuple:
        label = rng.choice(TYPE_LABELS * 4 + EDGE_CASE_TYPE_LABELS)
        description = rng.choice(["lobby", "lobby", "roof", "", None])
        return (
            rng.randrange(250),
            *make_site(),
            label,
            description,
            rng.choice(STATUSES),
            _random_timestamp(rng),
        )

    def make_device() -> tuple:
        inspection_id = rng.choice([*range(85), None])
        plural_type = rng.choice(PLURAL_TYPES * 4 + EDGE_CASE_PLURAL_TYPES)
        return (
            rng.randrange(150),
            inspection_id,
            plural_type,
            rng.choice(MANUFACTURERS),
            rng.choice(MODELS),
        )

    def make_stage() -> tuple:
        note = rng.choice(NOTES)
        label = (
            "Low Power"
            if note == "low voltage"
            else rng.choice(["Damaged", "Leaking, Damaged", "", None])
        )
        return rng.choice([*range(30, 270), None]), label, note

    deficiencies = [make_deficiency() for _ in range(500)]
    timestamp_ties = [
        (*row[:5], rng.choice(STATUSES), row[6]) for row in rng.sample(deficiencies, 80)
    ]
    devices = [make_device() for _ in range(900)]
    stages = [make_stage() for _ in range(450)]
    return {
        "inspections": [
            (inspection_id, *make_site(), _random_timestamp(rng))
            for inspection_id in range(2, 90)
        ],
        "deficiencies": deficiencies + timestamp_ties + deficiencies[:30],
        "devices": devices + devices[:40],
        "deficiency_stages": stages + stages[:30],
    }


def _make_device_register(rng: random.Random) -> dict[str, list[tuple]]:
    vertex_types = ["buildings"] * 5 + ["Buildings", None]
    buildings = [
        (f"b/{key}", str(key), vertex_type, rng.choice(["HQ", "Annex", None]))
        for key, vertex_type in enumerate(vertex_types)
    ]
    buildings.append(("b/unknown", "unknown", "buildings", "HQ"))

    def make_device(index: int) -> tuple:
        return (
            f"d/{index}",
            rng.choice([*"0000123459", "unknown", None]),
            rng.choice([f"i{rng.randrange(60)}"] * 6 + ["", None]),
            rng.choice(PLURAL_TYPES * 5 + ["Batteries ", "buildings", None]),
            rng.choice(MANUFACTURERS),
            rng.choice(["line", None]),
            rng.choice(MODELS),
            rng.choice(
                [
                    f"SERIAL{rng.randrange(30)}",
                    f" serial{rng.randrange(30)}",
                    "  N/A  ",
                    None,
                ]
            ),
            rng.choice(CREATED[:8] * 2 + CREATED),
        )

    def choose_owner() -> str:
        return (
            rng.choice(buildings)[0]
            if rng.random() < 0.4
            else f"d/{rng.randrange(210)}"
        )

    edges = [(choose_owner(), f"d/{rng.randrange(210)}") for _ in range(230)]
    chain = [(f"d/{index}", f"d/{index + 1}") for index in range(100, 112)]
    cycles = [
        ("d/1", "d/1"),
        ("d/2", "d/3"),
        ("d/3", "d/2"),
        ("d/108", "d/104"),
        ("ghost", "ghost"),
        ("d/7", "b/1"),
    ]
    return {
        "v_buildings": buildings,
        "v_devices": [make_device(index) for index in range(200)],
        "owns": edges + edges[:15] + chain + cycles,
    }


def make_example_fleet() -> dict[str, list[tuple]]:
    """Return a dataset small enough to compute the expected reports by hand."""
    ts = datetime.fromisoformat
    return {
        "customer_filter": [("Acme",), ("Absent",)],
        "lexicon": LEXICON,
        "customers": [(1, "Acme"), (2, "Other")],
        "buildings": [(10, "HQ"), (11, "Annex")],
        "inspections": [
            (100, 1, 10, ts("2019-01-01")),  # on the start date
            (101, 1, 10, ts("2020-06-01")),
            (102, 1, 10, ts("2023-01-01")),  # in the second device slice
            (103, 1, 10, ts("2024-06-01")),  # on the run date
            (104, 2, 11, ts("2020-01-01")),  # customer not in customer_filter
        ],
        "devices": [
            (1, 100, "batteries", "M1", "A"),
            (1, 101, "batteries", "M1", "A"),
            (1, 102, "batteries", "M1", "A"),
            (2, 100, "batteries", "M2", "B"),
            (3, 100, "hornstrobes", "M1", "AV"),
            (4, 100, "tamperswitches", None, "T"),
            (5, 103, "batteries", "M1", "A"),
            (6, 104, "batteries", "M1", "A"),
        ],
        "deficiencies": [
            (1, 1, 10, "Battery", "d1", "open", ts("2020-01-01")),
            (2, 1, 10, "Horn/Strobe", "d2", "open", ts("2021-01-01")),
            (3, 1, 10, "Horn/Strobe", "d3", "resolved", ts("2023-05-01")),
            (4, 1, 10, "Fire Dept. Connection", "d4", "open", ts("2022-01-01")),
            (5, 1, 10, None, "d5", "open", ts("2022-01-01")),
            (6, 1, 10, "Battery", "d6", "open", ts("2018-12-31")),
            (7, 2, 11, "Battery", "d7", "open", ts("2020-01-01")),
        ],
        "deficiency_stages": [
            (1, "Expired", "low voltage"),
            (1, "Expired", "low voltage"),
            (2, "Damaged", "replaced"),
            (3, "Damaged", "replaced"),
            (4, "Damaged", None),
        ],
        "tenants": [("1", "Acme")],
        "v_buildings": [("b/10", "10", "buildings", "HQ")],
        "v_devices": [
            (
                "d/p",
                "1",
                "p",
                "panels",
                "M1",
                None,
                "4100",
                "s0",
                "2019-03-01T08:00:00",
            ),
            ("d/a", "1", "a", "smoke", "M1", "mk", "P", "s1", "2020-12-31T23:59:59"),
            (
                "d/b",
                "1",
                "b",
                "smoke",
                "M1",
                "mk",
                "P",
                "s2",
                "2020-01-01T00:00:00",
            ),  # three hops from the building
            (
                "d/c",
                "1",
                "c",
                "smoke",
                "M1",
                "mk",
                "P",
                "s3",
                "2020-01-01T00:00:00",
            ),  # no owner
            (
                "d/d",
                "1",
                "d",
                "smoke",
                "M1",
                "mk",
                "duct",
                "s4",
                "2020-01-01T00:00:00",
            ),  # model case mismatch
            (
                "d/e",
                "1",
                "e",
                "smoke",
                None,
                "mk",
                "PH",
                "s5",
                "2021-01-01T00:00:00",
            ),  # null pivot key
        ],
        "owns": [
            ("b/10", "d/p"),
            ("d/p", "d/a"),
            ("d/a", "d/b"),
            ("b/10", "d/d"),
            ("b/10", "d/e"),
        ],
    }
