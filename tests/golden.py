"""A tiny hand-made store whose report results are worked out by hand.

Every name, email and figure in it is made up for the tests.

It pins thresholds, ties, NULL groups and the join fan-out of the category
report. Columns no report reads get plain filler values.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from souk.sources.schemas import SCHEMAS
from souk.sources.store import Store

DAY = dt.date(2024, 1, 1)


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def golden_rows() -> dict[str, list[tuple]]:
    return {
        "categories": [(1, "Audio"), (2, "Kitchen"), (3, "Garden"), (4, "Empty")],
        "sellers": [
            (1, "Acme, Inc.", "a@x.test", "Pune", "IN", DAY, D("4.00")),
            (2, "Acme, Inc.", "b@x.test", "Pune", "IN", DAY, D("4.00")),
            (3, "Idle Co", "c@x.test", "Pune", "IN", DAY, D("4.00")),
        ],
        "customers": [
            (1, "A", "1@x.test", "Pune", "IN", DAY),
            (2, "B", "2@x.test", "Pune", "IN", DAY),
            (3, "C", "3@x.test", None, "IN", DAY),
            (4, "D", "4@x.test", "Agra", "IN", DAY),
            (5, "E", "5@x.test", "Agra", "IN", DAY),
            (6, "F", "6@x.test", "Kochi", "IN", DAY),
        ],
        "products": [
            (1, 1, 1, "Speaker", D("100.00"), 19, DAY),
            (2, 2, 1, "Speaker", D("50.00"), 20, DAY),
            (3, 2, 2, "Kettle", D("10.05"), 0, DAY),
            (4, 3, 3, "Rake", D("20.00"), 5, DAY),
            (5, 3, 1, "Cable", D("5.00"), 100, DAY),
        ],
        "shop_orders": [
            (1, 1, _ts("2024-06-01 00:00:00"), "delivered", "cod", D("600.00")),
            (2, 2, _ts("2024-07-15 00:00:00"), "delivered", "card", D("440.20")),
            (3, 3, _ts("2025-06-30 00:00:00"), "delivered", "cod", D("200.00")),
            (4, 4, _ts("2025-06-30 10:00:00"), "delivered", "cod", D("40.20")),
            (5, 5, _ts("2024-08-01 00:00:00"), "cancelled", "cod", D("470.10")),
        ],
        "order_items": [
            (1, 1, 1, 1, 4, D("100.00"), D("400.00")),
            (2, 1, 2, 2, 4, D("50.00"), D("200.00")),
            (3, 2, 1, 1, 4, D("100.00"), D("400.00")),
            (4, 2, 3, 2, 4, D("10.05"), D("40.20")),
            (5, 3, 2, 2, 4, D("50.00"), D("200.00")),
            (6, 4, 3, 2, 4, D("10.05"), D("40.20")),
            (7, 5, 1, 1, 3, D("100.00"), D("300.00")),
            (8, 5, 2, 2, 3, D("50.00"), D("150.00")),
            (9, 5, 3, 2, 2, D("10.05"), D("20.10")),
        ],
        "commissions": [
            (1, 1, 1, D("0.12"), D("48.00")),
            (2, 2, 2, D("0.12"), D("24.00")),
            (3, 3, 1, D("0.12"), D("48.00")),
            (4, 4, 2, D("0.12"), D("4.82")),
            (5, 5, 2, D("0.12"), D("24.00")),
            (6, 6, 2, D("0.12"), D("4.82")),
            (7, 7, 1, D("0.12"), D("36.00")),
            (8, 8, 2, D("0.12"), D("18.00")),
            (9, 9, 2, D("0.12"), D("2.41")),
        ],
        "reviews": [
            (1, 1, 1, 5, "great", DAY),
            (2, 1, 2, 4, None, DAY),
            (3, 2, 3, 1, None, DAY),
            (4, 4, 4, 3, None, DAY),
            (5, 5, 5, 1, None, DAY),
        ],
        "item_returns": [
            (1, 1, "Wrong size", DAY, D("10.00")),
            (2, 4, "Wrong size", DAY, D("10.00")),
            (3, 4, "Wrong size", DAY, D("10.00")),
        ],
    }


def golden_store(spark, extra: dict[str, list[tuple]] | None = None) -> Store:
    rows = golden_rows()
    for name, more in (extra or {}).items():
        rows[name] = rows[name] + more
    frames = {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
    return Store.from_frames(spark, frames)


def as_tuples(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
