from datetime import datetime, timedelta

import pytest

from reelhouse.operators.sequence import sessions
from reelhouse.plans import sequences
from reelhouse.plans.current import build_rental_current
from reelhouse.sources.tables import parquet_sources
from tests.fixtures import frame
from tests.oracle import assert_same_rows, duck

CASES = [
    ("rental_gaps_by_customer", sequences.rental_gaps_by_customer, sequences.RENTAL_GAPS_BY_CUSTOMER_SQL),
    ("rental_visits", sequences.rental_visits, sequences.RENTAL_VISITS_SQL),
    ("max_concurrent_rentals", sequences.max_concurrent_rentals, sequences.MAX_CONCURRENT_RENTALS_SQL),
    ("open_rentals_end_of_day", sequences.open_rentals_end_of_day, sequences.OPEN_RENTALS_END_OF_DAY_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_sequence_report_matches_sql(spark, sf001, name, query, sql):
    assert_same_rows(query(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("bucket_minutes", [7, 60, 1440 * 30])
def test_bucket_size_does_not_change_results(spark, sf0001, bucket_minutes):
    rc = build_rental_current(parquet_sources(spark, sf0001)["rental"])
    for build, sql in [
        (sequences.build_rental_gaps_by_customer, sequences.RENTAL_GAPS_BY_CUSTOMER_SQL),
        (sequences.build_rental_visits, sequences.RENTAL_VISITS_SQL),
        (sequences.build_max_concurrent_rentals, sequences.MAX_CONCURRENT_RENTALS_SQL),
    ]:
        assert_same_rows(build(rc, bucket_minutes=bucket_minutes), duck(sf0001, sql))


def test_hand_made_visits_and_overlaps(spark):
    t = datetime(2024, 3, 1, 23, 40)
    rows = [
        # customer 1: 23:40, 00:10 (exactly 30 min later, same visit across midnight), 00:41 (new visit)
        dict(rental_id=1, rental_date=t, customer_id=1, return_date=t + timedelta(hours=5)),
        dict(rental_id=2, rental_date=t + timedelta(minutes=30), customer_id=1, return_date=t + timedelta(hours=1)),
        dict(rental_id=3, rental_date=t + timedelta(minutes=61), customer_id=1, return_date=None),
        # customer 2: returned at the instant the next one is checked out, and one never held
        dict(rental_id=4, rental_date=t, customer_id=2, return_date=t + timedelta(hours=1)),
        dict(rental_id=5, rental_date=t + timedelta(hours=1), customer_id=2, return_date=t + timedelta(hours=2)),
        dict(rental_id=6, rental_date=t, customer_id=3, return_date=t - timedelta(hours=1)),
    ]
    rc = frame(spark, "rental", rows)
    for bucket in (1, 1440):
        visits = sorted(tuple(r) for r in sequences.build_rental_visits(rc, bucket_minutes=bucket).collect())
        assert visits == [
            (1, t, t + timedelta(minutes=30), 2),
            (1, t + timedelta(minutes=61), t + timedelta(minutes=61), 1),
            (2, t, t, 1),
            (2, t + timedelta(hours=1), t + timedelta(hours=1), 1),
            (3, t, t, 1),
        ]
        peaks = dict(tuple(r) for r in sequences.build_max_concurrent_rentals(rc, bucket_minutes=bucket).collect())
        assert peaks == {1: 2, 2: 1, 3: 0}


def test_concurrent_rentals_sort_each_change_once_without_grouping_buckets(spark, sf0001):
    rc = build_rental_current(parquet_sources(spark, sf0001)["rental"], ["rental_date", "customer_id"])
    plan = sequences.build_max_concurrent_rentals(rc)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Join" not in plan
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and "__bucket" in line.split("]")[0]]


@pytest.mark.parametrize("all_keys", ["false", "true"])
def test_visits_move_the_rentals_once_by_customer_and_day(spark, sf0001, all_keys):
    setting = "spark.sql.requireAllClusterKeysForDistribution"
    spark.conf.set(setting, all_keys)
    try:
        rc = build_rental_current(parquet_sources(spark, sf0001)["rental"], ["rental_date", "customer_id"])
        visits = sequences.build_rental_visits(rc)
        visits.collect()
        plan = visits._jdf.queryExecution().executedPlan().executedPlan().toString()
    finally:
        spark.conf.unset(setting)
    assert "Join" not in plan
    shuffles = [line for line in plan.splitlines() if "+- Exchange hashpartitioning(" in line]
    # By rental id, by customer and day, and the visits near midnight by customer.
    assert len(shuffles) == 3 and plan.count("ReusedExchange") == 1


def test_sessions_of_odd_rows(spark):
    t = datetime(2024, 3, 1, 23, 0)
    minutes = lambda *ms: [t + timedelta(minutes=m) for m in ms]
    times = {
        1: minutes(0, 0, 0),  # repeated rows
        2: minutes(*range(0, 3 * 1440, 30)),  # one session over four days, every gap as long as allowed
        3: [None, *minutes(59, 90), None],  # a gap over midnight that is a minute too long; rows without a time
        4: [None],
        None: minutes(0, 5),
    }
    rows = [(k, x) for k, ts in times.items() for x in ts]
    df = spark.createDataFrame(rows, "k bigint, ts timestamp_ntz")
    for bucket in (7, 60, 1440):
        found = sorted(tuple(r) for r in sessions(df, "k", "ts", 30 * 60 * 1_000_000, bucket).collect())
        assert found == [
            (1, t, t, 3),
            (2, t, t + timedelta(minutes=3 * 1440 - 30), 144),
            (3, *minutes(59, 59), 1),
            (3, *minutes(90, 90), 1),
        ]
    assert sessions(df.where("false"), "k", "ts", 1).collect() == []
