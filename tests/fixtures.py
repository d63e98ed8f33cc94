"""Small inputs built by the tests.  All names, ids and lines are made up."""

import datetime as dt

from starboard.schemas import EVENT_SCHEMA

HOUR0 = 1704067200000  # 2024-01-01 00:00 UTC

# (batch, wire line, expected outcome)
EDGE_LINES = [
    (0, f"{HOUR0}\t5.0\tu1\tAlpha Cafe", "kept"),
    (0, f"{HOUR0 + 3599999}\t5.0\tu2\tAlpha Cafe", "kept"),
    (0, f"{HOUR0 + 3600000}\t1.0\tu1\tAlpha Cafe", "kept"),
    (0, f"{HOUR0 + 60000}\t3.0\tu3\tBo's Thé & Co", "kept"),
    (0, f"{HOUR0 + 60000}\t5\tu4\tGamma", "kept"),
    (0, f"{HOUR0 + 60000}\t4.0\tu1", "arity"),
    (0, f"{HOUR0 + 60000}\t4.0\tu1\tGamma\textra", "arity"),
    (0, f"{HOUR0 + 60000}\t4.0\tu1\t", "arity"),
    (0, "", "arity"),
    (1, f"{HOUR0}\t5.0\tu1\tAlpha Cafe", "kept"),
    (1, f"{HOUR0 + 120000}\t2.0\t\tBo's Thé & Co", "kept"),
    (1, f"{HOUR0 + 180000}\t4.0\tu3\tBo's Thé & Co\t\t", "kept"),
    (1, "-1\t5.0\tu5\tDelta", "kept"),
    (1, "oops\t5.0\tu1\tGamma", "time"),
    (1, " 12\t5.0\tu1\tGamma", "time"),
]

EXPECTED_RATINGS = [
    ("Alpha Cafe", HOUR0, 0, 0, 0, 0, 3),
    ("Delta", 0, 0, 0, 0, 0, 1),
    ("Alpha Cafe", HOUR0 + 3600000, 1, 0, 0, 0, 0),
    ("Bo's Thé & Co", HOUR0, 0, 1, 1, 1, 0),
    ("Gamma", HOUR0, 0, 0, 0, 0, 0),
]

EXPECTED_REACH = [("Alpha Cafe", 2), ("Bo's Thé & Co", 2), ("Delta", 1), ("Gamma", 1)]

EXPECTED_LAST_BATCH = [
    ("Alpha Cafe", HOUR0, 0, 0, 0, 0, 1),
    ("Delta", 0, 0, 0, 0, 0, 1),
    ("Bo's Thé & Co", HOUR0, 0, 1, 0, 1, 0),
]


def edge_events(spark, batch=None):
    """The edge lines as collector events, arriving one second apart."""
    base = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
    rows = [
        (i, base + dt.timedelta(seconds=i), bytearray(line.encode("utf-8")))
        for i, (b, line, _) in enumerate(EDGE_LINES)
        if batch is None or b == batch
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def events_from_bodies(spark, bodies, start=None, step_s=1):
    """Collector events from raw byte bodies."""
    base = start or dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
    rows = [(i, base + dt.timedelta(seconds=i * step_s), bytearray(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, EVENT_SCHEMA)
