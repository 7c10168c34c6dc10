"""Small hand-built tables.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from cartwheel.sources.events import EVENT_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# Ten events: a repeated view, two carts of one product in one session, a brand missing, a
# zero price, a product without a category code, three sessions over three days.
GOLDEN_ROWS = [
    (ts("2024-01-01 00:00:00"), "view", 1, 10, "electronics.phone", "acme", 100.0, 1, "s1"),
    (ts("2024-01-01 00:00:00"), "view", 1, 10, "electronics.phone", "acme", 100.0, 1, "s1"),
    (ts("2024-01-21 00:00:00"), "cart", 1, 10, "electronics.phone", "acme", 100.0, 1, "s2"),
    (ts("2024-01-21 00:05:00"), "cart", 1, 10, "electronics.phone", "acme", 100.0, 1, "s2"),
    (ts("2024-02-10 00:00:00"), "purchase", 1, 10, "electronics.phone", "acme", 100.0, 1, "s3"),
    (ts("2024-02-10 00:00:00"), "view", 2, 10, "electronics.phone", None, 200.0, 1, "s3"),
    (ts("2024-01-21 00:00:00"), "view", 3, 10, "electronics.phone", "zen", 400.0, 2, "s4"),
    (ts("2024-01-21 00:00:00"), "view", 4, 20, "appliances.kitchen.oven", "zen", 0.0, 2, "s4"),
    (ts("2024-02-10 00:00:00"), "purchase", 5, 20, "appliances.kitchen.oven", "zen", 50.0, 3, "s5"),
    (ts("2024-02-10 00:00:00"), "view", 6, 30, None, None, 10.0, 2, "s6"),
]


def golden(spark):
    return spark.createDataFrame(GOLDEN_ROWS, EVENT_SCHEMA)


def events_df(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)
