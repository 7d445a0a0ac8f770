"""Sequence reports on a hot key: one customer holds a third of all rentals."""

import random
from datetime import datetime, timedelta

import pytest

from reelhouse.operators.sequence import busiest_keys, max_running_total
from reelhouse.plans import sequences
from reelhouse.sources.declared import declared_schema
from tests.oracle import assert_same_rows, duck


def hot_key_rentals(n=3000, seed=11):
    """Made-up rentals: customer 1 has every third row, in bursts that cross
    midnight and bucket edges, with exact 30-minute gaps, same-instant
    checkouts, returns at checkout instants, open and backwards returns."""
    rnd = random.Random(seed)
    rows = []
    t = datetime(2023, 3, 1, 22, 0)
    for i in range(n):
        hot = i % 3 == 0
        customer = 1 if hot else rnd.randint(2, 200)
        if hot:
            t += timedelta(minutes=rnd.choice([0, 5, 29, 30, 31, 60, 600]))
            start = t
        else:
            start = datetime(2023, 1, 1) + timedelta(minutes=rnd.randint(0, 400 * 24 * 60))
        kind = rnd.random()
        if kind < 0.1:
            back = None
        elif kind < 0.15:
            back = start - timedelta(hours=1)
        elif kind < 0.25:
            back = start + timedelta(minutes=rnd.choice([5, 30]))
        else:
            back = start + timedelta(hours=rnd.randint(1, 200))
        rows.append((i + 1, start, rnd.randint(1, 50), customer, back, 1, start + timedelta(days=1)))
    return rows


@pytest.fixture(scope="module")
def hot_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("hot")
    spark.createDataFrame(hot_key_rentals(), declared_schema("rental")).coalesce(1).write.parquet(
        str(folder / "rental.parquet")
    )
    return str(folder)


@pytest.mark.parametrize("bucket_minutes", [45, 1440])
def test_sequence_reports_on_a_hot_key_match_sql(spark, hot_folder, bucket_minutes):
    from reelhouse.plans.current import build_rental_current

    rc = build_rental_current(spark.read.parquet(f"{hot_folder}/rental.parquet"))
    assert_same_rows(
        sequences.build_rental_gaps_by_customer(rc, bucket_minutes), duck(hot_folder, sequences.RENTAL_GAPS_BY_CUSTOMER_SQL)
    )
    assert_same_rows(
        sequences.build_rental_visits(rc, bucket_minutes=bucket_minutes), duck(hot_folder, sequences.RENTAL_VISITS_SQL)
    )
    assert_same_rows(
        sequences.build_max_concurrent_rentals(rc, bucket_minutes),
        duck(hot_folder, sequences.MAX_CONCURRENT_RENTALS_SQL),
    )


def test_only_busy_customers_are_split_by_day(spark, hot_folder):
    from reelhouse.plans.current import build_rental_current

    rental = spark.read.parquet(f"{hot_folder}/rental.parquet")
    busy = busiest_keys(rental, "customer_id", most=1)
    assert [tuple(r) for r in busy.collect()] == [(1,)]
    assert busiest_keys(rental, "customer_id").count() <= 200
    expected = duck(hot_folder, sequences.MAX_CONCURRENT_RENTALS_SQL)
    assert_same_rows(sequences.build_max_concurrent_rentals(build_rental_current(rental), 45, busy), expected)
    assert_same_rows(sequences.max_concurrent_rentals(spark, hot_folder), expected)

    peaks = sequences.max_concurrent_rentals(spark, hot_folder)
    peaks.collect()
    plan = peaks._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert "approx_top_k" in plan and "BroadcastHashJoin" in plan


def test_running_totals_without_any_busy_key(spark):
    events = spark.createDataFrame([(1, datetime(2024, 3, d), c) for d, c in ((1, 2), (2, 3), (3, -4))], "k bigint, t timestamp_ntz, d int")
    nobody = busiest_keys(events.where("false"), "k")
    assert nobody.collect() == []
    assert [tuple(r) for r in max_running_total(events, "k", "t", "d", busy=nobody).collect()] == [(1, 5)]
    assert max_running_total(events.where("false"), "k", "t", "d", busy=nobody).collect() == []
