"""Small change feeds for tests. All orders, customers and malformed values are synthetic."""

import csv
import io
import random
from collections import Counter, namedtuple
from datetime import datetime, timedelta
from decimal import Decimal

from changefold.schema import (
    CHANGE_FIELDS,
    LANDING_COLUMNS,
    LANDING_SCHEMA,
    MODELS,
    STATUSES,
)
from changefold.session import create_local_df
from changefold.sources.tables import INPUT_SCHEMAS
from tests import plain

Change = namedtuple("Change", LANDING_COLUMNS)
START = datetime(2025, 3, 1)
HEADER = ",".join(CHANGE_FIELDS)

# Names that sort differently in bytewise order than in numeric, case-insensitive or UTF-16 order.
_EDGE_CASE_FILE_NAMES = [
    "",
    "Z",
    "feed 1 [again]",
    "feed_10",
    "feed_7",
    "feed_7-b",
    "100%=+",
    "～",
    "\U0001f600",
]


def at_minute(minute):
    return START + timedelta(minutes=minute)


def change(
    tx_seq, op, order_id, status="pending", amount="10.00", customer_id=1, at=None
):
    """Build a change record without file metadata. By default its timestamp is derived from ``tx_seq``."""
    changed_at = at_minute((tx_seq or 0) if at is None else at)
    return Change(
        None,
        None,
        op,
        order_id,
        customer_id,
        status,
        amount and Decimal(amount),
        changed_at,
        tx_seq,
    )


def make_landing_rows(**files):
    """Return each file's changes with ``source_file`` and ``row_num`` populated."""
    return [
        row._replace(source_file=name, row_num=row_num)
        for name, rows in files.items()
        for row_num, row in enumerate(rows, start=1)
    ]


def make_landing_df(spark, rows):
    return create_local_df(spark, rows, LANDING_SCHEMA)


def as_csv(changes, fields=CHANGE_FIELDS, **dialect):
    """Serialize changes as CSV text with a header row."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n"} | dialect)
    writer.writerow(fields)
    for row in changes:
        values = row._asdict() | {
            "changed_at": row.changed_at and f"{row.changed_at:%Y-%m-%dT%H:%M:%SZ}"
        }
        writer.writerow(values.get(name, 'a "note",\non two lines') for name in fields)
    return buffer.getvalue()


def write_change_files(incoming_dir, **files):
    """Write each file's changes as CSV to ``incoming_dir``."""
    for name, changes in files.items():
        (incoming_dir / f"{name}.csv").write_text(as_csv(changes))


# A valid feed. Change 3 is redelivered, order 20 is updated after its delete, and change 5 arrives late.
SAMPLE_FEED = {
    "day_1": [
        change(1, "I", 10),
        change(2, "I", 20, customer_id=2),
        change(3, "U", 10, "paid"),
    ],
    "day_2": [
        change(3, "U", 10, "paid"),
        change(4, "D", 20, customer_id=2),
        change(6, "U", 10, "shipped"),
    ],
    "day_3": [
        change(5, "I", 30, customer_id=3),
        change(7, "U", 20, "paid", "77.70", customer_id=2),
    ],
}


def make_edge_case_landing(seed, size=450):
    """Generate landing rows with nulls, invalid values, conflicting duplicates, late changes and skewed keys."""
    rng = random.Random(seed)
    file_names = sorted(_EDGE_CASE_FILE_NAMES)
    rows, rows_per_file = [], Counter()

    def maybe_null(value):
        return None if rng.random() < 0.07 else value

    for i in range(size):
        tx_seq = 64 if rng.random() < 0.2 else i + rng.randint(-25, 0)
        name = (
            rng.choice(file_names)
            if rng.random() < 0.2
            else file_names[i * len(file_names) // size]
        )
        rows_per_file[name] += 1
        values = (
            rng.choice(["I", "I", "U", "U", "U", "U", "U", "U", "D", "d", ""]),
            2**40 if rng.random() < 0.33 else i // 8 + rng.randint(-4, 4),
            rng.choice([0, rng.randint(-3, 90)]),
            rng.choice([*STATUSES, "pending", "paid", "Paid", ""]),
            Decimal(rng.choice(["0.00", "-0.50", "12.00", "12.00", "99999999.99"])),
            START
            + timedelta(
                hours=i // 2 + rng.randint(-3, 3),
                microseconds=rng.choice([0, 0, 999_999]),
            ),
            tx_seq,
        )
        rows.append(Change(name, rows_per_file[name], *map(maybe_null, values)))
    replayed_rows = [
        row._replace(source_file="feed_10_replay")
        for row in rows
        if row.source_file == "Z"
    ]
    return rows + replayed_rows


def _make_edge_case_files(rng, changes):
    file_contents = {}
    for name in _EDGE_CASE_FILE_NAMES:
        fields = rng.choice(
            [
                CHANGE_FIELDS,
                CHANGE_FIELDS[::-1],
                ("note", *CHANGE_FIELDS, "status", "note"),
            ]
        )
        dialect = rng.choice(
            [{}, {"lineterminator": "\r\n"}, {"quoting": csv.QUOTE_ALL}]
        )
        file_contents[f"{name}.csv"] = as_csv(
            [row for row in changes if row.source_file == name], fields, **dialect
        )
    return file_contents | {
        "_damaged.csv": f'{HEADER}\nI,1,n/a,paid,"12,50",2025-02-30T00:00:00Z,900\n\nU,1\nU,1,2,paid,3,,901,extra',
        "a/b:c.csv": "op,order_id,Status,tx_seq\r\nD,7,paid,902\r\n",
        "blank first line.csv": f"\n{HEADER}\n",
        "empty.csv": "",
        "header only.csv": HEADER,
        "unfinished.csv.tmp": as_csv(changes[:3]),
        "shouting.CSV": as_csv(changes[:3]),
    }


def make_edge_case_inputs(seed):
    """Generate edge-case rows for every input table, within each table's data contract."""
    rng = random.Random(seed)
    landing = make_edge_case_landing(seed)
    history = make_edge_case_landing(seed + 1, 150)
    files = _make_edge_case_files(rng, make_edge_case_landing(seed + 2, 150))

    def corrupt_rows(rows):
        sampled = [row for row in rows if rng.random() < 0.9]
        with_nulls = [
            tuple(None if rng.random() < 0.2 else value for value in row)
            for row in rng.sample(sampled, 8)
        ]
        return [(*row, START) for row in sampled + with_nulls + rng.sample(sampled, 3)]

    def make_total():
        return rng.choice([None, 0, rng.randint(0, 50)])

    orders = plain.compute_order_states(
        plain.applied(history)
    ) + plain.compute_order_states(plain.applied(history[:40]))
    facts = [
        (c.tx_seq, c.order_id, c.customer_id, c.op, *c[5:8], c.source_file)
        for c in history
    ]
    return {
        "order_changes": landing,
        "change_files": [
            (name, at_minute(rng.randint(0, 3000)), text)
            for name, text in files.items()
        ],
        "load_ledger": [("feed_7", 1), ("gone", 2), ("Z", 2), ("100%=+", 5)],
        "stored_orders": corrupt_rows(orders),
        "stored_changes": corrupt_rows(facts),
        "stored_customers": corrupt_rows([(customer_id,) for customer_id in range(60)]),
        "asof_requests": [
            (i, rng.choice(landing).order_id, rng.choice(landing).tx_seq)
            for i in range(90)
        ],
        "model_audit": [
            (
                model,
                0 if build % 9 == 0 else rng.randint(0, 9),
                f"build-{build}",
                at_minute(rng.randint(0, 30)),
            )
            for build in range(50)
            for model in (*MODELS, "other")
            if rng.random() < 0.9
        ],
        "run_log": [
            (
                run_id,
                at_minute(rng.randint(0, 25)),
                action,
                None,
                5,
                rng.choice([0, 0, 0, 2]),
                *(make_total() for _ in range(5)),
            )
            for run_id, action in enumerate(
                rng.choices(["load_next", "reset", "RESET"], [10, 1, 1], k=60)
            )
        ],
    }


def write_inputs(spark, data_dir, tables):
    """Write all input tables to ``data_dir`` as Parquet. Those missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        create_local_df(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)
