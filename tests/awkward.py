"""Generate synthetic, schema-conformant edge-case data for every input table.

The data is skewed: one user accounts for over a third of the rows, and one transaction has hundreds
of duplicates. Timestamps fall on every boundary the plans use, and malformed values cover every
error the decoder must detect.
"""

import math
import random
import struct
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StringType

from tests.making import (
    REGISTRY_ROWS,
    make_arrow_table,
    encode_length_prefixed,
    encode_fact,
    encode_message,
    encode_transaction,
    encode_varint,
)
from txfeatures import schemas
from txfeatures.functions.clock import DAY, FIRST_MILLIS, HOUR, LAST_MILLIS, MINUTE
from txfeatures.plans.settings import SEED_CUTOFF_MILLIS as END
from txfeatures.sources.tables import TABLE_SCHEMAS

USER_IDS = [7] * 30 + [0, -7, 123, 2**31 - 1, -(2**31)] + list(range(8, 48))
AMOUNTS = [
    0.0,
    -0.0,
    math.nan,
    -math.nan,
    math.inf,
    -math.inf,
    3e38,
    -2e12,
    0.125,
    0.375,
    12.34,
]
CURRENCIES = ["INR"] * 6 + [
    "USD",
    "usd",
    " EUR",
    "GBP\n",
    "",
    "₹",
    "ＵＳＤ",
    "𝐔",
    "EURO" * 40,
]
OUTLIER_TIMESTAMPS = [
    0,
    -1,
    -DAY - 1,
    END // 1000,
    END * 1000,
    FIRST_MILLIS,
    FIRST_MILLIS - 1,
]
IRREGULAR_FILE_PATHS = [
    "",
    "flat.parquet",
    "2024-12-20/10/10",
    "2024-12-24/23/10/no-root",
    "t/2024-12-31/xx/10/f",
    "t/2024-12-24/22/7/f",
    "t/2024-02-30/10/10/f",
    "t/2024-12-24/24/00/f",
    "t/2024-12-24/22/60/f",
    "t/12024-12-24/23/00/f",
    "t/2024-12-24\n/23/00/f",
    "t/2024-12-25/01/59/",
    "t/2024-12-25/02/00/f",
    "t/2024-12-24/21/59/f",
    "s3a://x/transactions/transactions/2024-12-24/22/00/f",
]
_ENCODED_USER_AND_TIME = encode_varint(7) + encode_varint(END)
_ENCODED_AMOUNT = struct.pack("<f", 1.0)
MALFORMED_VALUES = [
    None,
    b"",
    b"\0\0\0\0",
    encode_message(1),
    b"\1" + encode_transaction(7, END)[1:],
    encode_transaction(7, END, schema_id=2**32 - 1),
    encode_transaction(7, END, schema_id=99),
    encode_transaction(7, END)[:-1],
    encode_transaction(2**31, END),
    encode_transaction(7, 2**63),
    encode_transaction(7, 2**70),
    encode_transaction(7, END, counterpart=-(2**31) - 1),
    encode_transaction(7, END, currency=b"\xff\xfe"),
    encode_transaction(7, END, currency=b"\xed\xa0\x80"),
    encode_transaction(7, END, currency=b"\xc0\xaf"),
    encode_message(
        1, _ENCODED_USER_AND_TIME, _ENCODED_AMOUNT, encode_varint(-1), encode_varint(30)
    ),
    encode_message(
        1,
        _ENCODED_USER_AND_TIME,
        _ENCODED_AMOUNT,
        encode_varint(2**63 - 1),
        b"EUR",
        encode_varint(30),
    ),
    encode_transaction(7, END, schema_id=3),
    encode_transaction(7, END, schema_id=4) + encode_length_prefixed("web"),
    encode_transaction(7, END, schema_id=4)
    + encode_length_prefixed("web")
    + encode_varint(2),
    encode_transaction(7, END, schema_id=4)
    + encode_length_prefixed("web")
    + encode_varint(-1),
    encode_transaction(7, END, schema_id=4)
    + encode_length_prefixed("web")
    + encode_varint(1)
    + encode_length_prefixed(b"\xe2\x82"),
]
ID_STRINGS = [
    "7",
    "007",
    "-7",
    "-0",
    "123",
    "2147483647",
    "-2147483648",
    "0" * 40 + "5",
] * 3 + [
    *(
        None,
        "",
        "-",
        "+7",
        " 7",
        "7\n",
        "7.0",
        "1e3",
        "٤٢",
        "2147483648",
        "-2147483649",
        "9" * 40,
    )
]
SUBMITTED_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    1e39,
    -0.0,
    -0.004,
    0.125,
    -0.375,
    12.346,
    1e30,
]
STORE_VALUES = [
    "0",
    "3",
    "12",
    "007",
    "9" * 18,
    "9" * 19,
    "",
    " 4",
    "4\n",
    "-4",
    "four",
    "٤",
]

_STRING_RECORD_SCHEMA = schemas.build_schema(
    schemas.build_schema(record_key=StringType(), record_value=StringType()),
    schemas.RECORD_SCHEMA[2:],
)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Omitted tables are empty, except for the schema registry."""
    rows_by_table = {"schema_versions": REGISTRY_ROWS, **tables}
    for name, schema in {**TABLE_SCHEMAS, "live_topic": _STRING_RECORD_SCHEMA}.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    archive = _generate_archive_rows(rng)
    sent_transactions = _generate_sent_transactions(rng)
    archive += [
        (*row, _archive_file_path(arrival_millis))
        for arrival_millis, row in sent_transactions
        if arrival_millis < END and rng.random() < 0.7
    ]
    history = [(*row[:2], rng.randint(1, 40)) for row in rng.choices(archive, k=900)]
    history += [
        (rng.choice(USER_IDS), _random_timestamp(rng, 5 * DAY), 1) for _ in range(30)
    ] * 2
    requests = [
        (
            request_id,
            rng.choice([*USER_IDS, None, 99_999]),
            rng.choice([None, *(_random_timestamp(rng, 14 * DAY) for _ in range(20))]),
            rng.choice(
                [None, _random_amount(rng), _random_amount(rng), _random_amount(rng)]
            ),
            rng.choice([0, 0, 0, 1, None, 2]),
        )
        for request_id in range(400)
    ]
    submissions = [
        (
            submission_id,
            rng.choice(ID_STRINGS),
            rng.choice([None, -1, -1001, 0] + [END * 1000 + rng.randrange(5000)] * 9),
            rng.choice([*SUBMITTED_AMOUNTS, *(rng.uniform(-99, 99) for _ in range(9))]),
            rng.choice([*CURRENCIES, None]),
            rng.choice(ID_STRINGS),
        )
        for submission_id in range(400)
    ]
    store_keys = [*map(str, sorted(set(USER_IDS))), "07", " 7", "", "user_7"]
    return {
        "txn_archive": archive,
        "txn_topic": _generate_topic_records(
            rng, _generate_transaction_messages(rng, sent_transactions)
        ),
        "history_topic": _generate_topic_records(
            rng, _generate_fact_messages(rng, sent_transactions)
        ),
        "live_topic": _generate_topic_records(
            rng,
            [
                (
                    END,
                    rng.choice([*store_keys[9:], None]),
                    rng.choice([*STORE_VALUES, None, None]),
                )
                for _ in range(200)
            ],
        ),
        "history_files": history,
        "score_requests": requests + requests[:40] + requests[:1] * 100,
        "txn_submissions": submissions,
        "kv_snapshot": [
            (key, rng.choice(STORE_VALUES)) for key in rng.sample(store_keys, 40)
        ],
        "consumer_offsets": [
            *(("features", 0, 65_600), ("features", 1, 0), ("features", 2, 10**12)),
            *(("features", 9, 5), ("Features", 3, 65_700), ("", 0, 65_400)),
        ],
    }


def _random_timestamp(rng: random.Random, span_millis: int) -> int:
    """Return a time within 1 ms of a half hour, so rows tie or are exactly one window apart."""
    return (
        END
        - rng.randrange(span_millis // HOUR * 2) * 30 * MINUTE
        + rng.choice([-1, 0, 0, 0, 1])
    )


def _random_amount(rng: random.Random) -> float:
    return rng.choice(AMOUNTS) if rng.random() < 0.2 else round(rng.uniform(-99, 99), 2)


def _random_transaction(rng: random.Random, millis: int) -> tuple:
    user_id = rng.choice(USER_IDS)
    counterpart_id = rng.choice([30, 30, 7, user_id % 50, (user_id + 1) % 50, -(2**31)])
    event_millis = rng.choice(OUTLIER_TIMESTAMPS[:4]) if rng.random() < 0.02 else millis
    return (
        user_id,
        event_millis,
        _random_amount(rng),
        rng.choice(CURRENCIES),
        counterpart_id,
    )


def _archive_file_path(millis: int) -> str:
    minutes = (millis - END) // MINUTE
    day = 32 + minutes // 1440
    return f"topics/transactions/2024-12-{day:02d}/{minutes // 60 % 24:02d}/{minutes % 60:02d}/f"


def _generate_archive_rows(rng: random.Random) -> list[tuple]:
    event_times = [_random_timestamp(rng, 14 * DAY) for _ in range(1500)]
    rows = [
        (
            *_random_transaction(rng, event_millis),
            _archive_file_path(
                min(END - 1, event_millis + rng.choice([0, 6 * MINUTE, 2 * DAY]))
            ),
        )
        for event_millis in event_times
    ]
    rows += [
        (*_random_transaction(rng, _random_timestamp(rng, DAY)), path)
        for path in IRREGULAR_FILE_PATHS
    ]
    rows += [
        (8, event_millis, 1.0, "INR", 30, _archive_file_path(END - DAY))
        for event_millis in OUTLIER_TIMESTAMPS
    ]
    rows += [
        (9, END - DAY, amount, "INR", 30, _archive_file_path(END - DAY))
        for amount in AMOUNTS
    ]
    rows += [(*row[:5], row[5] + "-resent") for row in rows[:50]]
    return (
        rows
        + [(7, END - 3 * DAY, -5.0, "INR", 30, _archive_file_path(END - 3 * DAY))] * 600
    )


def _generate_sent_transactions(rng: random.Random) -> list[tuple[int, tuple]]:
    """Return (arrival time, transaction) pairs spanning three six-hour blocks."""
    lags = [0] * 6 + [1, 1000, 10 * MINUTE, 30 * MINUTE, 40 * MINUTE, HOUR, 2 * DAY]
    arrival_times = [_random_timestamp(rng, 8 * HOUR) + 7 * HOUR for _ in range(700)]
    sent_transactions = [
        (arrival_millis, _random_transaction(rng, arrival_millis - rng.choice(lags)))
        for arrival_millis in arrival_times
    ]
    sent_transactions += [(END, (9, END, amount, "INR", 30)) for amount in AMOUNTS]
    sent_transactions += [(END + 7 * HOUR, row) for _, row in sent_transactions[:30]]
    sent_transactions += [
        (END - HOUR, (8, event_millis, 1.0, "INR", 30))
        for event_millis in OUTLIER_TIMESTAMPS
        if event_millis < END
    ]
    sent_transactions += [
        (END + 7 * HOUR, (8, event_millis, 1.0, "INR", 30))
        for event_millis in (LAST_MILLIS, LAST_MILLIS + 1)
    ]
    return sent_transactions + [(END + HOUR, (7, END + HOUR, -5.0, "INR", 30))] * 300


def _generate_transaction_messages(
    rng: random.Random, sent_transactions: list[tuple]
) -> list[tuple]:
    schema_suffixes = [
        (1, b""),
        (1, b"spare bytes"),
        (3, encode_length_prefixed("")),
        (4, encode_length_prefixed(" Web") + encode_varint(0)),
        (
            4,
            encode_length_prefixed("app")
            + encode_varint(1)
            + encode_length_prefixed("é" * 300),
        ),
    ]
    messages = [(END + rng.randrange(HOUR), b"07", value) for value in MALFORMED_VALUES]
    for arrival_millis, row in sent_transactions:
        schema_id, suffix = rng.choice(schema_suffixes)
        key = rng.choice([b"%02d" % row[0]] * 20 + [b"%d" % row[0], None, b"", b"\xff"])
        messages.append(
            (
                arrival_millis,
                key,
                encode_transaction(*row, schema_id=schema_id) + suffix,
            )
        )
    return messages


def _generate_fact_messages(
    rng: random.Random, sent_transactions: list[tuple]
) -> list[tuple]:
    delays = [-1, 0, 40, 10 * MINUTE, 10 * MINUTE + 1]
    messages = [
        (END, None, value)
        for value in (None, encode_transaction(7, END), encode_fact(7, END, 300)[:-1])
    ]
    return messages + [
        (
            arrival_millis + rng.choice(delays),
            b"%d" % row[0],
            encode_fact(*row[:2], rng.randint(-1, 2**40)),
        )
        for arrival_millis, row in rng.choices(sent_transactions, k=1200)
    ]


def _generate_topic_records(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    """Assign messages to random partitions, with out-of-order timestamps and offset gaps."""
    rng.shuffle(messages)
    offsets, records = [65_500] * 4, []
    for arrival_millis, key, value in messages:
        partition = rng.randrange(4)
        offsets[partition] += rng.choice([1] * 60 + [2, 9, 200_000])
        arrival_micros = arrival_millis * 1000 + rng.choice([0, 999])
        records.append(
            (key, value, "made", partition, offsets[partition], arrival_micros)
        )
    return records
