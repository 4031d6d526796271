"""Generate a small edge-case dataset. All patients, results and messages are synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from panelwise.sources.schemas import TABLE_SCHEMAS

LINE_BREAK = "\\.br\\"

VALUES = [
    *(
        "12",
        "-3.5",
        "+7",
        " 4.2 ",
        "0",
        "-0.0",
        "140",
        "150.25",
        "1234567890123456",
        "5.",
        ".5",
        "\t8",
    ),
    *(
        "1e3",
        "98.6F",
        "NaN",
        "nan",
        "-Infinity",
        "inf",
        "0x1.8p3",
        "0x1F",
        "١٢",
        " ١٢",
        "４２",
        "1,000",
        "5\n",
    ),
    *(
        "POSITIVE",
        "Gram-negative",
        "Negative <5",
        "Possible clot",
        "seropositive",
        "épos",
        "_neg",
        "𝐀pos",
        "🧪pos",
    ),
    *(
        "<0.01",
        ">=5 mg/L",
        " <= 5mmol/L ",
        "=3",
        "pH=7",
        "5 mmol/L",
        "5\vmg/dL",
        "5  mg/L",
        "5\xa0mg/L",
        "5 mg",
    ),
    *(
        "Not detected",
        "DETECTED",
        "None present",
        "undetectable",
        "Representative, see note",
        "cannot detect",
    ),
    *(
        "present, no",
        "noé present",
        "3-5",
        "Ward  12B",
        "WARD 7b ",
        "É 9",
        "",
        " ",
        "\\",
        "a.brb",
        "\\\nbr\\x",
    ),
    "long " * 5000 + "not present",
]
VALUE_SUFFIXES = [
    *[""] * 12,
    *(
        LINE_BREAK,
        LINE_BREAK + LINE_BREAK,
        LINE_BREAK + " ",
        LINE_BREAK + "note",
        LINE_BREAK + "note" + LINE_BREAK,
        LINE_BREAK + LINE_BREAK + "Not confirmed",
        "\\Xbr\\Seen 3 times",
    ),
    *(
        LINE_BREAK
        + "Call 1"
        + LINE_BREAK
        + "call  22"
        + LINE_BREAK
        + "Antigen present",
        LINE_BREAK + ".br\\",
        LINE_BREAK + "b" + LINE_BREAK + ".br\\",
        "\\🧪br\\neg",
    ),
    *("\\.BR\\x", "\\ br\\x", "\\\\br\\\\.br\\"),
]

# Each entry holds the battery code, battery name, order probability, and tests as (code, name) pairs.
PANELS = [
    (
        "LYTE",
        "Electrolytes",
        0.5,
        [("NA", "Sodium"), ("K", "Potassium"), ("CL", "Chloride")],
    ),
    ("CBC", "Complete Blood Count", 0.4, [("HB", "Hemoglobin"), ("HCT", "Hematocrit")]),
    ("LIV", "Liver, [set]", 0.3, [("AST", "AST"), ("ALT", "ALT")]),
    ("", "", 0.3, [("UR", "Urea"), ("B2", "β2 Microglobulin")]),
    (
        None,
        None,
        0.2,
        [("FLU", "Influenza A PCR"), ("EMO", "🧪 Test"), ("WIDE", "Ｚinc")],
    ),
    ("ODD", " ", 0.1, [("NA", "SODIUM"), ("NEW", "So dium"), (None, "")]),
    (None, None, 0.1, [("K", ""), ("FLU", "InfluenzaA PCR")]),
]

# Timestamps near year boundaries and both daylight saving time transitions.
START_TIMES = [
    *(
        datetime(2023, 3, 12, 1, 45),
        datetime(2023, 6, 30, 23, 30),
        datetime(2023, 11, 5, 0, 40),
    ),
    *(
        datetime(2023, 12, 31, 23, 30),
        datetime(2024, 3, 8, 2, 30),
        datetime(2024, 3, 10, 2, 30),
    ),
    datetime(1969, 12, 31, 23, 45),
]
TIME_STEPS = [
    *(
        timedelta(seconds=1),
        timedelta(minutes=30),
        timedelta(minutes=30, microseconds=1),
        timedelta(minutes=7),
    ),
    *(
        timedelta(hours=4),
        timedelta(hours=4, microseconds=-1),
        timedelta(hours=72),
        timedelta(hours=72, seconds=1),
    ),
]

CATALOG = [
    ("NA", "Sodium", "chemistry", "mmol/L", 10.0, 145.0, 4),
    ("K", "Potassium", "chemistry", "mmol/L", 12.0, None, 72),
    ("CL", "Chloride", None, "mg/L", None, 0.0, 0),
    ("HB", "Hemoglobin", "hematology", None, 200.0, 100.0, None),
    ("HCT", "Hemoglobin", "hematology", "L/L", 100.0, None, 1),
    ("UR", "Urea", "chemistry", "mmol/L", None, None, 2_000_000_000),
]
PANEL_MEMBERS = [
    ("LYTE", "NA", "Electrolytes"),
    ("LYTE", "CO2", None),
    ("CBC", "HB", "CBC"),
    ("NEVER", "NA", "Unused"),
]


def _inject_nulls(row, rng):
    return {name: None if rng.random() < 0.03 else value for name, value in row.items()}


def _generate_results(rng):
    rows = []
    for patient_mrn in [
        *["9999999999"] * 12,
        "",
        " 001",
        *(f"{i:03}" for i in range(24)),
    ]:
        ordered_at = rng.choice(START_TIMES)
        for _ in range(rng.randint(1, 8)):
            for battery_code, battery_name, order_probability, tests in PANELS:
                order = {
                    "resulting_lab_location": rng.choice(
                        ["North", "North", "north", None]
                    ),
                    "resulting_lab_code": "L1",
                    "battery_code_ordered": battery_code,
                    "ordered_datetime": ordered_at,
                    "order_number": rng.choice(
                        ["", f"N{rng.randrange(300)}", f"N{rng.randrange(300)}"]
                    ),
                    "patient_mrn": patient_mrn,
                    "battery_name": battery_name,
                }
                for test_code, test_name in (
                    tests if rng.random() < order_probability else ()
                ):
                    result = rng.choice(rng.choice([VALUES, VALUES[:8]])) + rng.choice(
                        VALUE_SUFFIXES
                    )
                    row = order | {
                        "result": result,
                        "test_name": test_name,
                        "test_code_ordered": test_code,
                    }
                    rows += [_inject_nulls(row, rng)] * rng.choice([1, 1, 1, 2])
            ordered_at += rng.choice(TIME_STEPS)
    rng.shuffle(rows)
    return rows


def _generate_feed(results, rng):
    """Generate a change feed for existing and new results, with timestamp ties, patient changes and redeliveries."""
    base_rows = rng.sample(results, 150) + _generate_results(rng)[:300]
    messages = []
    for message_id in rng.sample(range(10_000), 700):
        row = rng.choice(base_rows) | {
            "result": rng.choice(VALUES) + rng.choice(VALUE_SUFFIXES)
        }
        if rng.random() < 0.1:
            row["patient_mrn"] = "moved"
        header = {
            "message_id": message_id,
            "sent_at": datetime(2025, 1, 31, 22) + timedelta(hours=rng.randrange(4)),
            "message_type": rng.choice(
                ["new", "new", "new", "correct", "correct", "cancel", "NEW", None]
            ),
        }
        messages += [header | row] * rng.choice([1, 1, 2])
    rng.shuffle(messages)
    return messages


def _generate_peer_itemsets(rng):
    rows = []
    for dataset_id in range(1, 8):
        for _ in range(40):
            items = rng.choices(["A", "a", "B,C", "É", ""], k=rng.randint(1, 3))
            itemset = rng.choice([*[items] * 12, None, [], [*items, None]])
            rows.append(
                (
                    dataset_id,
                    itemset,
                    rng.choice([4, 4, 5, 5, 8, 10, 10, 4 * 10**12, 0, -1, None]),
                )
            )
    return [*rows, (8, None, None)]


def generate_edge_case_rows(seed=7):
    """Return a mapping from table name to rows, each a tuple or dict."""
    rng = random.Random(seed)
    results = _generate_results(rng)
    findings = ["positive", "negative", "negative", "indeterminate", "Positive", None]
    part_keys = [-5, 2, 10, 9, 2**62, None, *range(100, 130)]
    peers = [
        (1, "East", 10),
        (2, "East", 50),
        (3, None, 9),
        (4, "W", 0),
        (5, "W", -1),
        (6, "", None),
        (9, "X", 1),
    ]
    return {
        "lab_results": results,
        "lab_feed": _generate_feed(results, rng),
        "result_reviews": [
            (review_id, row["result"], row["test_name"], rng.choice(findings))
            for review_id, row in enumerate(results[:200])
        ],
        "peer_datasets": peers,
        "peer_itemsets": _generate_peer_itemsets(rng),
        "test_catalog": CATALOG,
        "battery_members": PANEL_MEMBERS,
        "lineitem": [
            (99, None),
            *((rng.randrange(40), rng.choice(part_keys)) for _ in range(200)),
        ],
    }


def write_table(path, table_name, rows):
    """Write rows to a single Parquet file using the table's declared schema."""
    columns = TABLE_SCHEMAS[table_name].names
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write_dataset(data_dir, rows_by_table):
    """Write a dataset with the given rows, leaving all other tables empty, and return its directory."""
    data_dir.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)
