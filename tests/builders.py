"""Small input tables built by the tests, with the delivered schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from skyfold.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def cost_line(line_id, account, service, day, cost, billed="2025-03-01T00:00:00", amortized="same",
              quantity="1", tags=None, resource=None, currency="USD", line_type="Usage"):
    start = ts(f"{day}T10:00:00")
    cost_d = None if cost is None else Decimal(str(cost))
    amort = cost_d if amortized == "same" else (None if amortized is None else Decimal(str(amortized)))
    return (line_id, account, line_type, service, "usage", start, start + dt.timedelta(hours=1), ts(billed),
            None if quantity is None else Decimal(quantity), "Hrs", cost_d, amort, currency, resource, tags)


def cost_lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["cost_lines"])


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


# The hand-worked case: period [2024-11-01, 2025-02-01), amortized equal to
# unblended cost.
HAND_WORKED = [
    (1, "A", "compute", "2024-11-03", 100),
    (2, "A", "compute", "2024-11-20", -30),
    (3, "B", "compute", "2024-11-05", -20),
    (4, "A", "storage", "2024-11-09", 40),
    (5, "B", "db", "2024-11-10", 40),
    (6, "B", "Refund: Credits", "2024-11-30", -15),
    (7, "A", "compute", "2024-12-01", 60),
    (8, "B", "queue", "2024-12-15", 0),
    (9, "A", "Refund: Credits", "2025-01-10", -25),
    (10, "A", "compute", "2025-02-01", 999),
]
HAND_START = dt.date(2024, 11, 1)
HAND_END = dt.date(2025, 2, 1)


def hand_worked_rows(with_odd_rows: bool = True):
    rows = [cost_line(i, a, s, d, c) for i, a, s, d, c in HAND_WORKED]
    if with_odd_rows:
        # A delivered copy, and an older version of line 5 that a
        # restatement replaced; neither may change any figure.
        rows.append(cost_line(4, "A", "storage", "2024-11-09", 40))
        rows.append(cost_line(5, "B", "db", "2024-11-10", 777, billed="2025-01-01T00:00:00"))
    return rows
