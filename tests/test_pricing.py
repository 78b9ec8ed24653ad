"""Prices attach to the interval valid at each row's time, however long ago it began."""

import datetime as dt
from decimal import Decimal

from promptlens.operators import pricing as PR


def test_open_interval_never_ends(spark):
    prices = spark.createDataFrame(
        [(1, "m", dt.datetime(1900, 1, 1), dt.datetime(1950, 1, 1)), (2, "m", dt.datetime(1949, 1, 1), None)],
        "price_id long, model string, valid_from timestamp, valid_to timestamp")
    facts = spark.createDataFrame([(1, "m", dt.datetime(1948, 1, 1)), (2, "m", dt.datetime(2126, 1, 1)),
                                   (3, "n", dt.datetime(2026, 1, 1))], "id long, model string, ts timestamp")
    timeline = PR.resolve_timeline(prices, "model", [])
    got = {r["id"]: r["price_id"] for r in PR.as_of_join(facts, timeline, "ts", "model", "model").collect()}
    assert got == {1: 1, 2: 2, 3: None}


def test_dollars_keep_every_digit(spark):
    units = spark.createDataFrame([(Decimal("146682.5000"),)], "u decimal(38,4)")
    row = units.select(PR.dollars(units.u, 6, "decimal(30,10)").alias("a"), PR.dollars(units.u, 8).alias("b")).first()
    assert row["a"] == Decimal("0.1466825000") and row["b"] == Decimal("0.00146683")
