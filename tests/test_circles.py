"""Circular payments on a dense made-up log, where a hub takes part in most circles."""

from __future__ import annotations

import random
from importlib import resources

import duckdb

from ledgerlens.functions.time import MS_PER_DAY
from ledgerlens.operators.circles import circular_payments
from ledgerlens.schema import TRANSFER_SCHEMA
from tests.helpers import assert_same_rows


def test_circles_of_a_dense_log_match_check_sql(spark):
    rng, wallets = random.Random(6), [f"a.{i:02d}" for i in range(14)]
    rows = []
    for i in range(900):
        a, b = rng.choice(wallets), rng.choice([wallets[3], rng.choice(wallets)])
        a, b = rng.choice([(a, b), (b, a)])
        # Whole days make many equal times.
        rows.append((str(i), a, b, rng.choice([1.0, 5.0, 0.0]), rng.randrange(60) * MS_PER_DAY, "send", rng.choice("uvw"), *"UabcD"))
    log = spark.createDataFrame([*rows, rows[0]], TRANSFER_SCHEMA)
    transfers = log.toPandas()
    con = duckdb.connect()
    con.register("transfers", transfers)
    expected = con.execute(resources.files("ledgerlens.operators").joinpath("circular_payments.sql").read_text()).df()
    assert len(expected) > 50
    assert_same_rows(circular_payments(log), expected)
