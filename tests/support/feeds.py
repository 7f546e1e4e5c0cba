"""Small test feeds represented as Python rows. All accounts, email addresses and amounts are synthetic."""

import random
from collections import namedtuple
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martshift.sources.schemas import FEED

Feed = dict[str, list[tuple]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(14,8)": pa.decimal128(14, 8),
}
SCHEMAS = {
    table: pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, columns.split(", "))
        ]
    )
    for table, columns in FEED.schemas.items()
}
ROW_TYPES = {
    table: namedtuple(table, schema.names) for table, schema in SCHEMAS.items()
}

MICRO = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


CUTOFF = utc("2026-01-14 23:00")


def make_feed(**tables: Iterable[tuple]) -> Feed:
    """Build a feed from the given rows, defaulting to five currencies, ``CUTOFF`` and otherwise empty tables."""
    defaults = {
        "currencies": [("EUR", 2), ("USD", 2), ("GBP", 2), ("JPY", 0), ("KWD", 3)],
        "extract_meta": [(CUTOFF,)],
    }
    return {
        table: [ROW_TYPES[table](*row) for row in (defaults | tables).get(table, ())]
        for table in SCHEMAS
    }


def write_feed(feed: Feed, folder: Path, part: int = 0) -> str:
    """Write one Parquet part file per table to a feed folder."""
    for table, rows in feed.items():
        dataset = folder / f"{table}.parquet"
        dataset.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            [row._asdict() for row in rows], SCHEMAS[table]
        )
        pq.write_table(arrow_table, dataset / f"part-{part}.parquet")
    return str(folder)


def read_feed(folder: str) -> Feed:
    tables = {
        table: pq.read_table(f"{folder}/{table}.parquet").to_pylist()
        for table in SCHEMAS
    }
    return {
        table: [ROW_TYPES[table](**row) for row in rows]
        for table, rows in tables.items()
    }


def make_edge_case_feed(seed: int = 1, n_orders: int = 600) -> Feed:
    """Generate a random feed from a few edge-case values, so ties, boundary values and orphan keys are common."""
    rng = random.Random(seed)
    pick = rng.choice
    dst_overlap = [
        utc(f"2025-10-26 {time}") for time in ("00:15", "00:45", "01:15", "01:45")
    ]
    boundaries = [
        *dst_overlap,
        *[
            CUTOFF + shift
            for shift in (
                -MICRO,
                0 * HOUR,
                MICRO,
                3 * HOUR,
                -240 * HOUR,
                -240 * HOUR - MICRO,
                -2 * DAY,
            )
        ],
        *[
            utc(text)
            for text in (
                "2025-03-30 00:59:59.999999",
                "2025-03-30 01:00",
                "2025-06-30 22:00",
            )
        ],
        *[
            utc(text)
            for text in (
                "2025-04-22 13:59:59.999999",
                "2025-04-22 14:00",
                "2025-12-25 09:00:30",
            )
        ],
    ]

    def rand_ts() -> datetime:
        uniform_ts = utc("2025-03-01") + rng.randrange(322 * 86_400_000_000) * MICRO
        return pick(boundaries) if rng.random() < 0.45 else uniform_ts

    def rand_nullable_ts() -> datetime | None:
        return pick([None, rand_ts()])

    def rand_email() -> str:
        formatter = pick(
            [
                str,
                str,
                str,
                str.upper,
                str.title,
                " {}".format,
                "{} ".format,
                "\t{}".format,
            ]
        )
        return (
            pick(["", "guest"])
            if rng.random() < 0.04
            else formatter(f"zoë{rng.randrange(70)}@shop.test")
        )

    def rand_account_id() -> int:
        return pick([7, 7, 7, -3, 2**40, *range(1, 110)])

    def rand_order_id() -> int:
        return rng.randrange(-2, n_orders + 5)

    def rand_currency() -> str:
        return pick(
            ["EUR"] * 8
            + ["USD"] * 5
            + ["JPY", "KWD", "CLF", "LATE", "NONE", "XTS", "usd"]
        )

    def rand_amount() -> int:
        return pick(
            [
                0,
                1,
                25,
                50,
                1000,
                2000,
                2000,
                4000,
                4000,
                -700,
                5_000_000_050,
                rng.randrange(9_000),
            ]
        )

    def rand_label(*common_labels: str) -> str:
        return pick([*common_labels, *common_labels, "UNKNOWN", ""])

    states = ["open", "open", "fulfilled", "fulfilled", "fulfilled", "cancelled"]
    lifecycle = [(rand_order_id(), pick(states), rand_ts()) for _ in range(n_orders)]
    lifecycle += [
        (key, state, pick(dst_overlap))
        for key in range(0, n_orders, 6)
        for state in ("open", "fulfilled")
    ]
    rng.shuffle(lifecycle)
    days = [date(2025, 3, 10) + n * DAY for n in range(305)]
    codes = [
        "PROMO-SAVE10",
        "PROMO-SAVE",
        "promo-save10",
        " PROMO-SAVE10",
        "WELCOME",
        "Welcome",
        "",
    ]
    feed = make_feed(
        customer_versions=[
            (
                rand_account_id(),
                rand_email(),
                rand_label("basic", "vip", "VIP"),
                rand_label("north", "south"),
                rand_ts(),
                rand_nullable_ts(),
            )
            for _ in range(230)
        ],
        customer_status_events=[
            (rand_account_id(), pick(["deleted", "restored"]), rand_ts())
            for _ in range(130)
        ],
        platform_orders=[
            (
                key,
                pick([None, rand_account_id(), rand_account_id(), rand_account_id()]),
                pick([None, rand_email(), rand_email()]),
                rand_ts(),
            )
            for key in range(n_orders)
        ],
        order_lines=[
            (
                n * 97,
                rand_order_id(),
                f"{pick('SSSs')}{n % 14}",
                pick([0, 1, 1, 2, -1]),
                rand_amount(),
                pick([0, 0, rand_amount()]),
            )
            + (rand_currency(), rand_ts())
            for n in range(2 * n_orders)
        ],
        payment_events=[
            (
                n,
                rand_order_id(),
                pick(["capture", "capture", "refund"]),
                rand_amount(),
                rand_currency(),
                rand_ts(),
                rand_ts(),
            )
            for n in range(3 * n_orders // 2)
        ],
        order_lifecycle_events=[(n, *event) for n, event in enumerate(lifecycle)],
        order_promo_applications=[
            (
                rand_order_id() // 2,
                pick([1, 1, 2, 3]),
                pick(codes),
                rand_ts(),
                rand_nullable_ts(),
            )
            for _ in range(n_orders)
        ],
        shipments=[
            (n, rand_order_id(), rand_ts(), rand_nullable_ts(), rand_ts())
            for n in range(n_orders)
        ],
        products=[
            (f"S{n}", f'Item "{n}",\nboxed', rand_label("toys", "Toys", "tools"))
            for n in range(12)
        ],
        currencies=[
            ("EUR", 2),
            ("USD", 2),
            ("JPY", 0),
            ("KWD", 3),
            ("CLF", 4),
            ("LATE", 1),
            ("NONE", 2),
        ],
        fx_daily=[
            (day, code, Decimal(pick(["0.5", "0.85", "0.93", "3.05", "0.00620001"])))
            for code, start in {
                "USD": 0,
                "JPY": 0,
                "KWD": 0,
                "CLF": 0,
                "LATE": 150,
                "XTS": 0,
                "EUR": 290,
            }.items()
            for day in days[start:]
            if rng.random() < (0.9 if day.weekday() < 5 else 0.05)
        ],
    )
    _inject_rare_cases(feed, first_order=n_orders + 10)
    for table in set(feed) - {"products", "currencies", "extract_meta"}:
        feed[table] += feed[table][::9] + feed[table][:1] * 20
        random.Random(seed).shuffle(feed[table])
    return feed


def _inject_rare_cases(feed: Feed, first_order: int) -> None:
    """Add three accounts sharing an email, with the lowest id deleted after each has placed an unpaid order."""
    created_at = utc("2025-03-02")
    rare_cases = make_feed(
        customer_versions=[
            (500 + n, "triplet@shop.test", "basic", "north", created_at, None)
            for n in range(3)
        ],
        customer_status_events=[(500, "deleted", created_at + 2 * DAY)],
        platform_orders=[
            (first_order + n, 500 + n, None, created_at + DAY) for n in range(3)
        ],
    )
    for table in ("customer_versions", "customer_status_events", "platform_orders"):
        feed[table] += rare_cases[table]
