"""Builds a data directory of edge-case tables. All names and malformed lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallywood.passengers import COLUMNS, UNLABELLED_SCHEMA
from tallywood.plans.comparing import WAREHOUSE_TABLES

NAN = float("nan")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    " padded ",
    'Doe, "J", Jr',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "line\r\nbreak",
    "carriage\rreturn",
    "ends with return\r",
    "\n",
    "tab\there",
    "nul\0inside",
    "#hash",
    "it's ${env:HOME} {0} 100%",
    "007",
    "é",
    "e\u0301",
    "\uff5e",
    "\U0001f6a2",
    "\ufeffmarked",
]

COLUMN_VALUES = {
    "survived": [0, 0, 1, 1, None, 2],
    "pclass": [1, 2, 3, 3, None, -4],
    "full_name": EDGE_CASE_TEXTS,
    "sex": [
        "female",
        "male",
        "male",
        "Female",
        "male ",
        "",
        None,
        "\uff5e",
        "\U0001f6a2",
    ],
    "age": [None, NAN, 0.0, -1.0, 0.5, 10.0, 10.0, 29.5, 35.0, 60.0, 79.5, 80.0, 999.0],
    "sibsp": [0, 1, 2, None],
    "parch": [0],
    "ticket": EDGE_CASE_TEXTS + ["OPEN PASS"] * 13,
    "fare": [None, NAN, 0.0, 0.0, -12.5, 0.0002, 7.25, 7.2501, 7.2502, 1e12],
    "cabin": [None],
    "embarked": ["S", "C", "Q", None],
    "route_id": [1001, 1001, 1004, 1007, 999_999, None],
}

MALFORMED_LINES = [
    "",
    "   ",
    ",",
    ",,,,,,,,,,,,",
    ",,,,,,,,,,,,,",
    "1",
    '"1","0","3","Doe, ""J"", Jr","male"," 22.5 ",+1,-0,007,1e2,"NA",S ,1001',
    '2,1,1,"cut off',
    '3,1,1,stray"quote',
    '4,1,1,"closed"late',
    '5,1,1, "space first"',
    '6,1,1,"back\\",female,.5,0,0,x,5.',
    "7,1.5",
    '8,1,1,x,female,"12,50"',
    "9223372036854775807,1",
    "9223372036854775808,1",
    "9,1,1,x,male,92233720368547758080,0,0,t,Infinity",
    "10,1,1,x,male,1d",
    "11,\t1",
    "12, ",
    "13,\u0661",
    "14,0x1",
    "#N/A,n/a,<NA>,None,NULL,-1.#IND,nan,N/A,#NA,1.#QNAN,null,#N/A N/A,-nan",
    "15,0,2, NA ,TRUE,3E-1",
]

_HEADER = ",".join(UNLABELLED_SCHEMA.names)

MALFORMED_FILES = [
    "",
    "\ufeff",
    "\n \r\n",
    _HEADER,
    f'\ufeff{_HEADER}\r\n1,3,"two\r\nlines",male,20\r\n\r\n2,1,x,F,NA\r\n',
    f'\n{_HEADER}\n3,3,"a\n\nb ""c""",female,\n4,x\n5,1,n,male,1,0,0,t,1,c,S,1,extra\n6',
    f'{_HEADER}\n7,1,fine\n8,1,"cut off',
    f'{_HEADER}\n9,1,stray"quote\n10,1,fine\n',
    'age,"sex",age,insured,Sex\n30,female,x,TRUE,male\n"",,,,\n4,male\r',
    "unknown\nvalue\n",
]


def _random_passenger(rng: random.Random, passenger_id: int) -> dict:
    return {"passenger_id": passenger_id} | {
        name: rng.choice(v) for name, v in COLUMN_VALUES.items()
    }


def _to_csv_line(passenger: dict) -> str:
    fields = (
        "" if passenger[name] is None else str(passenger[name]) for name in COLUMNS
    )
    return ",".join(
        '"' + field.replace('"', '""').replace("\n", " ") + '"' for field in fields
    )


def _random_line_records(rng: random.Random) -> list[dict]:
    files = {
        "b.csv": [",".join(COLUMNS), *MALFORMED_LINES, *MALFORMED_LINES],
        "\U0001f6a2.csv": [
            ",".join(COLUMNS),
            *(_to_csv_line(_random_passenger(rng, i)) for i in range(150)),
        ],
        "\uff5e.csv": [
            "another,header",
            *(_to_csv_line(_random_passenger(rng, i)) for i in range(50)),
        ],
        "a.csv": [",".join(COLUMNS)],
    }
    records = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    columns = ("line_id", "file_name", "line_no", "raw_line")
    return [dict(zip(columns, (3 * i, *record))) for i, record in enumerate(records)]


def _random_feed(rng: random.Random, known_ids: list[int]) -> list[dict]:
    midnight = datetime(2024, 2, 2, tzinfo=UTC)
    times = [
        None,
        midnight - timedelta(microseconds=1),
        midnight,
        midnight + timedelta(hours=37),
    ]
    feed = [
        _random_passenger(
            rng,
            rng.choice([known_ids[0], rng.choice(known_ids), rng.randrange(500, 560)]),
        )
        | {"record_id": i, "recorded_at": rng.choice(times)}
        | {"received_at": midnight + timedelta(hours=i)}
        for i in range(200)
    ]
    return feed + rng.choices(feed, k=30) + feed[:1] * 100


def _inject_nulls(rng: random.Random, table: pa.Table) -> list[dict]:
    key_column, *value_columns = table.column_names
    rows = table.slice(0, 150).to_pylist()
    return [
        row | {name: None for name in value_columns if rng.random() < 0.1}
        for row in rows
    ]


def write(output_dir: Path, sample_dir: Path) -> str:
    """Write the tables as Parquet in random row order, using the schemas from `sample_dir`."""
    rng = random.Random(7)
    ids = [*rng.sample(range(-200, 400), 297), 2**33, 2**60, 2**60 + 1]
    tables = {
        "passengers": [_random_passenger(rng, i) for i in ids],
        "test_passengers": [_random_passenger(rng, i) for i in range(40)]
        + [_random_passenger(rng, 40) | {"sex": "F", "embarked": "V", "cabin": "A1"}],
        "train_csv": _random_line_records(rng),
        "test_csv": [
            {"file_id": i, "file_name": f"{i}.csv", "csv_text": text}
            for i, text in enumerate(MALFORMED_FILES)
        ],
        "passenger_feed": _random_feed(rng, ids),
    }
    for name in ("routes", "boarding_forms", *WAREHOUSE_TABLES):
        tables[name] = _inject_nulls(rng, pq.read_table(sample_dir / f"{name}.parquet"))
    for form in tables["boarding_forms"]:
        form["passenger_id"] = rng.choice([None, ids[1], *rng.sample(ids, 4)])
    for name, table_rows in tables.items():
        rng.shuffle(table_rows)
        schema = pq.read_schema(sample_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(table_rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
