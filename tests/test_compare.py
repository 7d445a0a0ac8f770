"""Comparisons of the star, return times and customer sketches."""

from datetime import datetime

import pytest

from reelhouse.plans import approx, survival
from reelhouse.plans.current import RENTAL_CURRENT_SQL
from reelhouse.plans.refresh import default_warehouse
from tests.oracle import duck


def test_survival_of_a_few_rentals(spark):
    day = lambda n, hour=0: datetime(2025, 12, n, hour)
    # Returned after 1, 1 and 3 days; one still out after 31 days; one with a return before the checkout.
    rows = [(1, day(1), day(2)), (1, day(1), day(2, 23)), (1, day(1), day(4)), (1, day(1), None), (1, day(5), day(4))]
    rc = spark.createDataFrame(rows, "inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz")
    copies = spark.createDataFrame([(1, 7)], "inventory_id long, film_id long")
    films = spark.createDataFrame([(7, 3)], "film_id long, rental_duration int")
    got = sorted(map(tuple, survival.build_rental_return_survival(rc, copies, films).collect()))
    assert [r[:4] for r in got] == [(3, 1, 4, 2), (3, 3, 2, 1)]
    assert [round(r[4], 9) for r in got] == [0.5, 0.25]


def test_customers_of_any_span_within_error(spark, sf001):
    exact = duck(sf001, f"""
        WITH m AS (SELECT DISTINCT date_trunc('month', rental_date)::DATE AS month, customer_id
                   FROM ({RENTAL_CURRENT_SQL}) rc WHERE customer_id IS NOT NULL),
          months AS (SELECT DISTINCT month FROM m)
        SELECT a.month AS first_month, b.month AS last_month, count(DISTINCT customer_id) AS n FROM months a JOIN months b ON a.month <= b.month
        JOIN m ON m.month BETWEEN a.month AND b.month GROUP BY 1, 2""").rows
    got = {tuple(r)[:2]: r.customers_estimate for r in approx.active_customers_any_period(spark, sf001).collect()}
    assert set(got) == {r[:2] for r in exact}
    assert all(abs(got[a, b] - n) <= max(2, 0.05 * n) for a, b, n in exact)
