"""Small shop datasets for tests. All ids, names and comments are synthetic, and many values are deliberately corrupt."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cartlens.sources.schemas import raw_schema

NAN = float("nan")

INVALID_TIMESTAMPS = [
    "2021-02-30 10:00:00",
    "2021-03-01 25:00:00",
    "2021-03-01 24:00:00",
    "2021-03-01 10:00:60",
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
    "01/03/2021 10:00",
    "2021-03-01",
    "2021-3-1 10:00:00",
    "2021-03-01T10:00:00",
    "2021-03-01 10:00:00.5",
    "2021-03-01 10:00:00Z",
    " 2021-03-01 10:00:00",
    "2021-03-01 10:00:00\n",
    "pending",
    "",
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "NA",
    "null",
    "a,b",
    '"',
    'say "hi"',
    "back\\slash\\",
    '\\"',
    "tab\there",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\n",
    "#not a comment",
    "café",
    "café",
    "～",
    "\U0001f4e6",
    'long, "quoted"\n' * 4000,
]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's raw schema."""
    schema = to_arrow_schema(raw_schema(name))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write raw tables to a directory and return its path."""
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def minimal_tables() -> dict[str, list[tuple]]:
    """Return tables for five orders whose features can be computed by hand."""

    def make_order(order_id, purchased, delivered, estimated):
        delivered_at = delivered and f"2018-{delivered}:00"
        return (
            order_id,
            "c1",
            "delivered",
            f"2018-{purchased}:00",
            None,
            None,
            delivered_at,
            to_timestamp(estimated),
        )

    def to_timestamp(month_and_day):
        return f"2018-{month_and_day} 00:00:00"

    items = [
        ("o1", 1, "p1", 100, 10),
        ("o1", 2, "p2", 50, 20),
        ("o2", 1, "p1", 80, 8),
        ("o3", 1, "p3", 30, 5),
    ]
    items.append(("o4", 1, "p9", 20, 4))
    reviews = [
        ("o1", 5, "01-06"),
        ("o1", 2, "01-08"),
        ("o2", 1, "01-21"),
        ("o4", 5, "02-09"),
        ("o5", 4, "02-13"),
    ]
    weights = {"p1": 100, "p2": 300, "p3": None}
    return {
        "shop_orders": [
            make_order("o1", "01-01 10:00", "01-05 09:00", "01-10"),
            make_order("o2", "01-06 23:00", "01-20 01:00", "01-15"),
            make_order("o3", "02-04 08:00", None, "02-20"),
            make_order("o4", "02-07 12:00", "02-07 00:00", "02-10"),
            make_order("o5", "02-08 09:00", "02-12 10:00", "02-15"),
        ],
        "order_items": [
            (order_id, item_id, product_id, "s1", None, *amounts)
            for order_id, item_id, product_id, *amounts in items
        ],
        "products": [
            (index, product_id, "a", 1, 1, 1, weights[product_id], 1, 1, 1)
            for index, product_id in enumerate(weights)
        ],
        "order_reviews": [
            ("r", order_id, score, None, None, to_timestamp(created), None)
            for order_id, score, created in reviews
        ],
    }


def messy_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all nine tables with nulls, NaNs, duplicates, invalid timestamps, orphaned foreign keys and key skew."""
    rng = random.Random(seed)

    def maybe_corrupt(value, *edge_cases):
        return rng.choice([None, *edge_cases]) if rng.random() < 0.12 else value

    def skewed_key(prefix, cardinality):
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"

    def random_timestamp(start, min_days, max_days):
        timestamp = start + timedelta(
            seconds=rng.randrange(min_days * 86400, max_days * 86400 + 1)
        )
        return maybe_corrupt(str(timestamp), *INVALID_TIMESTAMPS)

    def random_amount():
        return maybe_corrupt(round(rng.lognormvariate(3, 1), 2), NAN, 0.0)

    def random_text():
        return rng.choice([None, None, *EDGE_CASE_STRINGS])

    def random_location():
        return (
            maybe_corrupt(rng.randrange(1000, 1040)),
            random_text(),
            maybe_corrupt(skewed_key("S", 6), "", "s0", "～", "\U0001f4e6"),
        )

    def with_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 12
        return rng.sample(rows, len(rows))

    def with_row_ids(rows):
        row_ids = rng.sample(
            [*range(-5, len(rows)), *range(2**60, 2**60 + len(rows))], len(rows)
        )
        return [(row_id, *row) for row_id, row in zip(row_ids, rows)]

    purchase_times = {
        f"o{index}": datetime(2021, 1, 1) + timedelta(seconds=rng.randrange(10**7))
        for index in range(130)
    }
    orders = [
        (
            order_id,
            maybe_corrupt(skewed_key("c", 70)),
            maybe_corrupt(skewed_key("status", 4), ""),
            random_timestamp(ts, 0, 0),
        )
        + (
            random_timestamp(ts, 0, 1),
            random_timestamp(ts, 1, 3),
            random_timestamp(ts, -2, 25),
            random_timestamp(ts, 8, 22),
        )
        for order_id, ts in list(purchase_times.items())[1:120]
    ]
    orders.insert(
        0,
        (
            "o0",
            "c0",
            "status1",
            *(
                str(purchase_times["o0"] + timedelta(days))
                for days in (0, 1, 2, 9.5, 7)
            ),
        ),
    )
    items = [
        (
            skewed_key("o", 130),
            maybe_corrupt(rng.randrange(1, 4)),
            maybe_corrupt(skewed_key("p", 45)),
            maybe_corrupt(skewed_key("s", 9)),
        )
        + (
            random_timestamp(purchase_times["o1"], 0, 9),
            random_amount(),
            random_amount(),
        )
        for _ in range(330)
    ]
    reviews = [
        (
            skewed_key("r", 150),
            maybe_corrupt(order_id),
            maybe_corrupt(rng.choice([1, 2, 3, 4, 5, 5, 5]), 0, 9),
            random_text(),
            random_text(),
        )
        + (
            random_timestamp(purchase_times[order_id], -3, 30),
            random_timestamp(datetime(2022, 9, 20), 0, 20),
        )
        for order_id in (skewed_key("o", 130) for _ in range(170))
    ]
    payments = [
        (
            skewed_key("o", 130),
            1,
            maybe_corrupt(skewed_key("type", 4)),
            None,
            random_amount(),
        )
        for _ in range(100)
    ]
    products = [
        (
            maybe_corrupt(f"p{index % 40}"),
            maybe_corrupt(skewed_key("cat", 24), ""),
            None,
            7.0,
        )
        + tuple(maybe_corrupt(float(rng.randrange(60)), NAN) for _ in range(5))
        for index in range(55)
    ]
    geolocations = [
        (
            zip_code,
            maybe_corrupt(rng.uniform(-30, 3), NAN, 0.0),
            maybe_corrupt(rng.uniform(-46.7, -46.6), NAN),
            city,
            state,
        )
        for zip_code, city, state in (random_location() for _ in range(90))
    ]
    translations = [
        (maybe_corrupt(f"cat{index % 21}"), maybe_corrupt(f"en{index % 19}", "Unknown"))
        for index in range(27)
    ]
    return {
        "shop_orders": with_duplicates(orders),
        "order_items": with_duplicates(items),
        "order_reviews": with_duplicates(reviews),
        "order_payments": with_duplicates(payments),
        "products": with_row_ids(products + products[:3]),
        "customers": with_row_ids(
            with_duplicates(
                [
                    (maybe_corrupt(skewed_key("c", 60)), *random_location())
                    for _ in range(230)
                ]
            )
        ),
        "sellers": with_row_ids(
            with_duplicates(
                [
                    (maybe_corrupt(skewed_key("s", 9)), *random_location())
                    for _ in range(12)
                ]
            )
        ),
        "geolocation": with_duplicates(geolocations),
        "category_translation": with_row_ids(translations + translations[:2]),
    }
