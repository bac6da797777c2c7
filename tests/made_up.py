"""Test input tables. All chats, orders, files and paths are synthetic, and many are deliberately malformed."""

import json
import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from chatlake.schemas import MESSAGE_FIELDS, ORDER_FIELDS

CUSTOMER, COURIER = 1, 2
RUN_DATE = date(2024, 2, 1)
NOON = int(datetime(2024, 1, 15, 12, tzinfo=UTC).timestamp())

_TYPES = {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_()}
_RUN_DATE_FIELD = ("run_date", pa.date32())
SCHEMAS = {
    "chat_messages": [
        *[(field.column, _TYPES[field.sql_type]) for field in MESSAGE_FIELDS],
        _RUN_DATE_FIELD,
    ],
    "delivery_orders": [
        ("order_id", pa.int64()),
        ("city_code", pa.string()),
        _RUN_DATE_FIELD,
    ],
    "input_files": [
        ("file_id", pa.int64()),
        _RUN_DATE_FIELD,
        *[(name, pa.string()) for name in ("dataset", "file_name", "content")],
    ],
    "message_feed": [
        ("line_id", pa.int64()),
        ("received_at", pa.timestamp("us")),
        ("payload", pa.string()),
    ],
    "lake_files": [
        ("file_path", pa.string()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us")),
    ],
    "cities": [
        (name, pa.string())
        for name in ("city_code", "city_name", "market", "time_zone")
    ],
}


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, fields in SCHEMAS.items():
        table = pa.Table.from_pylist(list(tables.get(name, [])), pa.schema(fields))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_df(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    """Create an in-memory DataFrame with the given input table's schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))
    )


def append_table_file(data_dir: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Atomically add a Parquet file to a streaming source table."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name])),
        table_dir / f".{file_name}",
    )
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_files(input_dir: Path, contents: dict[str, str | bytes]) -> str:
    """Populate ``input_dir`` from a mapping of relative paths to file contents."""
    for name, content in contents.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(input_dir)


def utc_datetime(seconds: float) -> datetime:
    """Convert epoch seconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def make_message(
    order_id: int | None, sender: int | None, after: int = 0, **overrides: object
) -> dict:
    """Build a typical message sent ``after`` seconds past ``NOON``; any sender other than ``COURIER`` is a customer."""
    return {
        "sender_app_type": "Courier App" if sender == COURIER else "Customer iOS",
        "customer_id": CUSTOMER,
        "from_id": sender,
        "to_id": CUSTOMER if sender == COURIER else COURIER,
        "chat_started_by_message": after == 0,
        "order_id": order_id,
        "order_stage": "PICKING_UP",
        "courier_id": COURIER,
        "message_sent_time": utc_datetime(NOON + after).isoformat() + "Z",
        "run_date": RUN_DATE,
    } | overrides


def order(
    order_id: int | None, city_code: str | None = "AAA", run_date: date = RUN_DATE
) -> dict:
    """Build an order record."""
    return {"order_id": order_id, "city_code": city_code, "run_date": run_date}


def to_json_record(row: dict) -> dict:
    """Map a message or order row to its source JSON field names."""
    fields = ORDER_FIELDS if "city_code" in row else MESSAGE_FIELDS
    return {field.json_name: row[field.column] for field in fields}


def to_json_text(rows: Sequence[dict]) -> str:
    """Serialize rows as the contents of a valid JSON input file."""
    return json.dumps([to_json_record(row) for row in rows], indent=2)


def edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with many ties, duplicates, nulls, extreme values and timestamps on window boundaries."""
    rng = random.Random(seed)
    messages = _generate_messages(rng)
    orders = _generate_orders(rng)
    return {
        "chat_messages": messages,
        "delivery_orders": orders,
        "input_files": _files(rng, messages, orders),
        "message_feed": _generate_feed_lines(rng, messages),
        "lake_files": _generate_file_listing(rng),
        "cities": [
            {
                "city_code": code,
                "city_name": f"City {code}",
                "market": None,
                "time_zone": zone,
            }
            for code, zone in _TIME_ZONES.items()
        ],
    }


_RUN_DATES = [date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 4), date(2024, 4, 4)]
_HOT_ORDER_ID = 7
_ORDER_IDS = [*range(-3, 110), 2**63 - 1, -(2**63)]
_CITY_CODES = ["AAA"] * 6 + [
    "042",
    "042",
    "BBB",
    "KTM",
    "OFF",
    "aaa",
    "AAA ",
    "N/A",
    'X, "y"',
    "5%20",
    "",
    None,
]
_CITY_CODES += ["ZÜR", " ", "a=b:*"]
_TIME_ZONES = {
    "AAA": "Europe/Warsaw",
    "042": "America/Toronto",
    "KTM": "Asia/Kathmandu",
    "BBB": "Mars/Olympus",
    "OFF": "+02:00",
    "N/A": None,
    "NIL": "Africa/Nairobi",
}
_APPS = ["Customer iOS"] * 8 + [
    "Customer Android",
    "courier app",
    "Customer iOS ",
    "Courier App β",
    "",
    None,
]
_STAGES = ["PICKING_UP", "DELIVERING", "DELIVERED"] * 4 + [
    "delivered",
    " RETOURNÉ ",
    "🛵",
    "￮",
    "",
    None,
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2023-02-29T10:00:00Z",
    "2024-01-01T24:00:00Z",
    "2024-01-01T23:59:60Z",
    "2024-01-01T10:00:00Z\n",
    " 2024-01-01T10:00:00Z",
    "2024-01-01T10:00:00.5Z",
    "2024-01-01T10:00:00+00:00",
    "2024-1-1T10:00:00Z",
    "2024-01-01t10:00:00z",
    "２０２４-01-01T10:00:00Z",
]
_BASE_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 50),
    datetime(2024, 2, 29, 23, 30),
    datetime(2024, 3, 31, 0, 30),
] * 4 + [
    datetime(1969, 12, 31, 23, 45),
    datetime(2024, 3, 10, 6, 30),
]
_OFFSETS_SECONDS = [0, 0, 0, 1, 29, 30, 299, 300, 301, 600, 1799, 1800, 1801, 3600]
_OFFSETS_DAYS = [0, 0, 0, 0, 1, 6, 7, 7, 28, 29]


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    for order_id in [*_ORDER_IDS[:-10], *_ORDER_IDS[-2:], None, *[_HOT_ORDER_ID] * 50]:
        sent_at = rng.choice(_BASE_TIMESTAMPS) + timedelta(
            days=rng.choice(_OFFSETS_DAYS)
        )
        customer_id = rng.randrange(-2, 25)
        courier_id = rng.randrange(20, 32)
        run_date = rng.choice(_RUN_DATES)
        for position in range(rng.choice([1, 1, 2, 3, 5, 9])):
            sent_at += timedelta(seconds=rng.choice(_OFFSETS_SECONDS))
            courier_id = rng.randrange(20, 32) if rng.random() < 0.1 else courier_id
            from_courier = rng.random() < 0.45
            row = {
                "sender_app_type": "Courier App" if from_courier else rng.choice(_APPS),
                "customer_id": customer_id,
                "from_id": (
                    rng.randrange(-2, 32)
                    if rng.random() < 0.1
                    else courier_id if from_courier else customer_id
                ),
                "to_id": customer_id if from_courier else courier_id,
                "chat_started_by_message": rng.random()
                < (0.8 if position == 0 else 0.1),
                "order_id": order_id,
                "order_stage": rng.choice(_STAGES),
                "courier_id": courier_id,
                "message_sent_time": (
                    rng.choice(_INVALID_TIMESTAMPS)
                    if rng.random() < 0.07
                    else sent_at.isoformat() + "Z"
                ),
            }
            row = {
                name: None if rng.random() < 0.02 else value
                for name, value in row.items()
            }
            rows.append(
                row
                | {
                    "run_date": (
                        rng.choice(_RUN_DATES) if rng.random() < 0.25 else run_date
                    )
                }
            )
    rows += [
        row | {"run_date": rng.choice(_RUN_DATES)} for row in rng.choices(rows, k=80)
    ]
    rows += [make_message(_HOT_ORDER_ID, COURIER)] * 30
    rows += [make_message(1, CUSTOMER, message_sent_time="9999-12-31T23:59:59Z")]
    rng.shuffle(rows)
    return rows


def _generate_orders(rng: random.Random) -> list[dict]:
    return [
        order(order_id, rng.choice(_CITY_CODES), rng.choice(_RUN_DATES))
        for order_id in [*_ORDER_IDS, None, None, *[_HOT_ORDER_ID] * 4]
        for _ in range(rng.choice([0, 1, 1, 1, 2, 4]))
    ]


def _corrupt_record(rng: random.Random, row: dict) -> dict:
    record = to_json_record(row)
    if rng.random() < 0.2:
        record[rng.choice(list(record))] = rng.choice(
            ["12", 4.5, True, 2**63, "true", 7, ["~a", 1], {"k": 'é"'}]
        )
    if rng.random() < 0.1:
        record.pop(rng.choice(list(record)))
    if rng.random() < 0.1:
        record[rng.choice(["orderid", "end", "device"])] = rng.choice(
            [1, "x", {"orderId": 3}, None, 0.5]
        )
    return record


def _files(rng: random.Random, messages: list[dict], orders: list[dict]) -> list[dict]:
    contents = []
    for run_date in _RUN_DATES[:2]:
        for dataset, rows in [("messages", messages), ("orders", orders)]:
            well_formed = [
                json.dumps(
                    [_corrupt_record(rng, row) for row in rng.sample(rows, 60)],
                    indent=rng.choice([None, 2]),
                    ensure_ascii=rng.random() < 0.5,
                )
                for _ in range(3)
            ]
            malformed = [
                "",
                " \r\n\t",
                well_formed[0][:-9],
                well_formed[0] + "]",
                "[{}, 1]",
                "[null]",
                "{}",
                "not json",
            ]
            texts = [
                *well_formed,
                well_formed[0],
                well_formed[1].replace("\n", "\r\n"),
                "[]",
                "[{}]",
                *malformed,
            ]
            contents += [(run_date, dataset, text) for text in texts]
        contents += [
            (run_date, "other", well_formed[0]),
            (run_date, "Orders", well_formed[1]),
            (run_date, "other", ""),
        ]
    name_templates = [
        "part {}.json",
        "_{}.json",
        ".{}",
        "../{}.json.gz",
        "größe:{}*[a].json",
    ]
    return [
        {
            "file_id": 1000 - index,
            "run_date": run_date,
            "dataset": dataset,
            "file_name": rng.choice(name_templates).format(index),
            "content": content,
        }
        for index, (run_date, dataset, content) in enumerate(contents)
    ]


def _generate_feed_lines(rng: random.Random, messages: list[dict]) -> list[dict]:
    payloads = [
        json.dumps(_corrupt_record(rng, row)) for row in rng.sample(messages, 150)
    ]
    payloads += [
        None,
        "",
        " ",
        "[]",
        "null",
        "{}",
        payloads[0][:-1],
        payloads[0] + " x",
        payloads[0] + " ",
    ]
    received_at, lines = datetime(2024, 2, 25), []
    for line_id in rng.sample(range(-50, 5000), 450):
        received_at += timedelta(
            seconds=rng.choice([0, 0, 0, 900, 900, 3600, 4 * 3600, 24 * 3600])
        )
        jitter = timedelta(microseconds=rng.choice([0, 0, 1, -1]))
        payload = rng.choice(payloads[:3] if rng.random() < 0.4 else payloads)
        lines.append(
            {
                "line_id": line_id,
                "received_at": received_at + jitter,
                "payload": payload,
            }
        )
    return lines


def _generate_file_listing(rng: random.Random) -> list[dict]:
    top_level_names = [
        "2023-12-01",
        "2024-01-01",
        "2024-02-01",
        "2024-02-30",
        "2024-1-01",
        "scratch é",
        "",
        "a.json",
    ]
    datasets = [
        "aggregations",
        "customer_courier_conversations",
        "customer_courier_conversations.csv",
        "_x",
        "",
    ]
    subdirs = [
        [],
        [],
        ["year=2024", "month=1"],
        ["city_code=N%2FA"],
        ["_temporary", "0"],
        [""],
        ["a.json"],
    ]
    file_names = [
        "a.json",
        "b.parquet",
        "b.v2.parquet",
        ".json",
        "..a.json",
        "parquet",
        "c.JSON",
        "d.csv",
        "_SUCCESS",
        "",
    ]
    paths = {"a.json", "2024-03-01", "2024-04-01/", "2024-05-01/loose.json"}
    for _ in range(600):
        paths.add(
            "/".join(
                [
                    rng.choice(top_level_names),
                    rng.choice(datasets),
                    *rng.choice(subdirs),
                    rng.choice(file_names),
                ]
            )
        )
    cutoff = datetime(2024, 1, 1, 1)
    return [
        {
            "file_path": path,
            "size_bytes": rng.choice([0, 5, 2**20 - 1, 2**20, 2**40]),
            "modified_at": cutoff
            - timedelta(
                microseconds=rng.choice([1, 10**12] + [0] * ("2023" not in path))
            ),
        }
        for path in sorted(paths)
    ]
