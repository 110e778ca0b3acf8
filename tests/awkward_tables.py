"""Small synthetic input tables that consist mostly of edge cases.

Values are drawn from short lists so that ties, duplicates, nulls and rows on window boundaries are common.
``NOW`` falls just after daylight saving time ends in North America, and some rows predate the Unix epoch.
"""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.functions.times import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from tidemark.schemas import INPUT_SCHEMAS, TXN_COLUMNS

WINDOW_BOUNDARY = datetime(2025, 11, 2, 5, 2, tzinfo=UTC)
NOW = WINDOW_BOUNDARY + 20 * SECOND

TEXTS = [
    "Café",
    "Cafe\u0301",
    "CAFÉ",
    "Café ",
    "",
    'a "b"\nc',
    "\U0001f6d2",
    "ｚ",
    "x" * 5000,
    "b",
    "a",
    "c",
]
AMOUNTS = [
    Decimal(text)
    for text in ("0.00", "0.05", "-0.05", "12.50", "-12.50", "12.50", "99999999.99")
]
AMOUNT_TEXTS = ["1.005", "-1.005", "-0.004", "007", "99999999.994", "12.5"]
BAD_AMOUNT_TEXTS = [
    "99999999.995",
    "1.",
    ".5",
    "+1",
    "1e3",
    " 1",
    "1\n",
    "１２",
    "",
    "9" * 50,
    None,
]
TIME_TEXTS = [
    "now",
    "2025-11-02 05:03:00",
    "2025-03-09 02:30:00",
    "2024-02-29 23:59:59",
]
BAD_TIME_TEXTS = [
    "NOW",
    "2025-02-29 00:00:00",
    "2025-11-02 24:00:00",
    "2025-11-02 05:03:60",
    "2025-1-2 5:3:0",
    "2025-11-02T05:03:00",
    "2025-11-02 05:03:00\n",
    "0000-01-01 00:00:00",
    None,
]


def write_edge_case_tables(output_dir: Path, seed: int = 1, size: int = 300) -> str:
    """Write every input table to ``output_dir`` as Parquet. All tables are empty if ``size`` is 0."""
    generator = _ShopDataGenerator(Random(seed), size)
    for name, schema in INPUT_SCHEMAS.items():
        rows = getattr(generator, name)() if size else []
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    ts_ntz = pa.timestamp("us")
    bigint = pa.int64()
    string = pa.string()
    extra_schemas = {
        "events": dict(
            event_id=bigint,
            ts=ts_ntz,
            user_id=bigint,
            event_type=string,
            value=pa.float64(),
            props=string,
        ),
        "orders": dict(o_orderkey=bigint, o_orderdate=ts_ntz),
        "lineitem": dict(l_orderkey=bigint, l_shipdate=ts_ntz),
    }
    for name, columns in extra_schemas.items():
        table = pa.table(
            {
                column: generator.column_of(data_type)
                for column, data_type in columns.items()
            }
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class _ShopDataGenerator:
    def __init__(self, rng: Random, size: int):
        self.random = rng
        self.pick = rng.choice
        self.size = size
        self.txns = [self.recorded_txn() for _ in range(size)]

    def moment(self) -> datetime:
        ages = [
            minutes * MINUTE for minutes in (-180, -1, 0, 1, 2, 3, 4, 5, 6, 7, 60, 61)
        ]
        ages += [days * DAY for days in (1, 7, 14, 30, 100, 200)] + [
            6 * DAY + 5 * HOUR + 2 * MINUTE
        ]
        return (
            WINDOW_BOUNDARY
            - self.pick(ages)
            + self.pick([timedelta(), -MICROSECOND, 20 * SECOND])
        )

    def txn(self) -> dict:
        return {
            "txn_id": self.pick(
                [7, self.random.randint(-5, 150), self.random.randint(-5, 150)]
            ),
            "customer_id": self.pick([1, 1, 1, 2, 3, 4, 5, 6, 2**40]),
            "merchant": self.pick(TEXTS),
            "category": self.pick(TEXTS[:5]),
            "amount_usd": self.pick(AMOUNTS),
            "currency": self.pick(["USD", "EUR"]),
            "country": self.pick(["USD", "Oskavia"]),
            "txn_ts": self.moment(),
            "status": self.pick(
                ["POSTED", "POSTED", "POSTED", "posted", "POSTED ", "PENDING"]
            ),
        }

    def recorded_txn(self) -> dict:
        txn = self.txn()
        began_at = min(
            NOW,
            txn["txn_ts"]
            + self.pick([timedelta()] * 4 + [40 * SECOND, MINUTE, 3 * MINUTE, DAY]),
        )
        committed_at = min(
            NOW,
            began_at + self.pick([timedelta()] * 4 + [MICROSECOND, MINUTE, 3 * MINUTE]),
        )
        return txn | {"began_at": began_at, "committed_at": committed_at}

    def with_nulls(self, row: dict, null_rate: float = 0.05) -> dict:
        return {
            name: None if self.random.random() < null_rate else value
            for name, value in row.items()
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(with_duplicates, len(with_duplicates))

    def column_of(self, data_type: pa.DataType) -> pa.Array:
        choices = {
            pa.int64(): [1, 2],
            pa.string(): [*TEXTS[:5], None],
            pa.float64(): [0.5, -1.25, None],
        }
        values = choices.get(data_type) or [
            None,
            *(self.moment().replace(tzinfo=None) for _ in range(30)),
        ]
        return pa.array(self.random.choices(values, k=self.size), data_type)

    def shop_txns(self) -> list[dict]:
        pre_epoch_txn = self.recorded_txn() | {
            "txn_ts": datetime(1969, 12, 31, 23, 59, 30, tzinfo=UTC)
        }
        return self.with_repeats([*self.txns, pre_epoch_txn])

    def lake_txns(self) -> list[dict]:
        synced_rows = [
            {name: txn[name] for name in TXN_COLUMNS}
            for txn in self.txns
            if self.random.random() < 0.85
        ]
        lake_only_rows = [
            self.with_nulls(self.txn(), 0.3) for _ in range(self.size // 8)
        ]
        return self.with_repeats(
            [*synced_rows, *lake_only_rows, dict.fromkeys(TXN_COLUMNS)]
        )

    def shop_customers(self) -> list[dict]:
        def make_customer(customer_id: int) -> dict:
            names = [*TEXTS[:2], None]
            countries = ["Oskavia", None]
            details = {
                "email": "",
                "signup_date": date(2025, 1, 1),
                "country": self.pick(countries),
            }
            return {"customer_id": customer_id, "name": self.pick(names), **details}

        return self.with_repeats(
            [
                make_customer(customer_id)
                for customer_id in (1, 1, 1, 2, 3, 3, 4, 5, 99, None)
            ]
        )

    def txn_versions(self) -> list[dict]:
        seq_nums = self.random.sample(range(-100, 10**12), self.size // 2)
        return [
            {
                "version_seq": n,
                **self.txn(),
                **self.with_nulls({"updated_at": self.moment()}),
            }
            for n in seq_nums
        ]

    def txn_changes(self) -> list[dict]:
        def make_change(seq: int) -> dict:
            op = self.pick(["I", "U", "U", "D", "M", "d"])
            txn = self.with_nulls(self.txn())
            payload = (
                {"txn_id": txn["txn_id"]}
                if op == "D" and self.random.random() < 0.8
                else txn
            )
            timestamps = {"changed_at": self.moment(), "published_at": self.moment()}
            return {"change_seq": seq, "op": op, **payload, **timestamps}

        return self.with_repeats(
            [
                make_change(seq)
                for seq in self.random.sample(range(10**6), self.size // 2)
            ]
        )

    def txn_inbox(self) -> list[dict]:
        def make_request(amount_text: str | None, ts_text: str | None) -> dict:
            raw_fields = {"amount_text": amount_text, "ts_text": ts_text}
            request = {
                "request_id": self.random.randint(1, 60),
                "received_at": NOW + self.pick([1, 40, 100]) * SECOND,
            }
            return self.with_nulls(self.txn(), 0.01) | raw_fields | request

        texts = [
            (self.pick(AMOUNT_TEXTS), self.pick(TIME_TEXTS))
            for _ in range(self.size // 3)
        ]
        texts += [(invalid, "now") for invalid in BAD_AMOUNT_TEXTS] + [
            ("1", invalid) for invalid in BAD_TIME_TEXTS
        ]
        return self.with_repeats([make_request(*pair) for pair in texts])

    def sync_registry(self) -> list[dict]:
        names = ("shop_txns_to_lake", "shop_txns_to_lake ", "idle", "failing", "")
        return [
            {"sync_name": name, "source_relation": None, "sync_kind": "time"}
            for name in names
        ]

    def sync_progress(self) -> list[dict]:
        watermarks = {
            "shop_txns_to_lake": self.pick([WINDOW_BOUNDARY - 7 * MINUTE, None]),
            "SHOP_TXNS_TO_LAKE": WINDOW_BOUNDARY,
            "idle": None,
            "failing": NOW + DAY + MICROSECOND,
        }
        return [
            {"sync_name": name, "interval_seconds": 300, "last_processed_time": ts}
            for name, ts in watermarks.items()
        ]

    def sync_runs(self) -> list[dict]:
        def make_run(run_id: int) -> dict:
            name = self.pick(
                ["shop_txns_to_lake", "shop_txns_to_lake", "dropped", "failing", ""]
            )
            details = {
                "sync_name": name,
                "command": self.pick(
                    ["run txns_to_lake", "run txns-to-lake", "RUN TXNS_TO_LAKE"]
                ),
                "status": (
                    "failed"
                    if name == "failing"
                    else self.pick(["succeeded"] * 3 + ["failed", "Failed"])
                ),
                "rows_written": self.pick([0, 5]),
                "message": "",
                **{
                    column: self.moment()
                    for column in ("range_lo", "range_hi", "started_at", "ended_at")
                },
            }
            if self.random.random() < 0.9:
                details["range_hi"] = details["range_lo"] + MINUTE
            return {"run_id": run_id, **self.with_nulls(details)}

        return [make_run(run_id) for run_id in range(self.size)]
