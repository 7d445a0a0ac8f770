import pytest

from reelhouse.plans import current, reports
from tests.oracle import assert_same_rows, duck

CASES = [
    ("daily_active_customers", reports.daily_active_customers, reports.DAILY_ACTIVE_CUSTOMERS_SQL),
    ("rentals_by_weekday_hour", reports.rentals_by_weekday_hour, reports.RENTALS_BY_WEEKDAY_HOUR_SQL),
    ("top_customers", reports.top_customers, reports.TOP_CUSTOMERS_SQL),
    ("top_films_per_month", reports.top_films_per_month, reports.TOP_FILMS_PER_MONTH_SQL),
    ("revenue_by_month_store", reports.revenue_by_month_store, reports.REVENUE_BY_MONTH_STORE_SQL),
    ("staff_monthly_rank", reports.staff_monthly_rank, reports.STAFF_MONTHLY_RANK_SQL),
    ("inventory_utilization", reports.inventory_utilization, reports.INVENTORY_UTILIZATION_SQL),
    ("rental_duration_by_film", reports.rental_duration_by_film, reports.RENTAL_DURATION_BY_FILM_SQL),
    ("customer_rfm", reports.customer_rfm, reports.CUSTOMER_RFM_SQL),
    ("customer_lifetime_summary", reports.customer_lifetime_summary, reports.CUSTOMER_LIFETIME_SUMMARY_SQL),
    ("never_rented_films", reports.never_rented_films, reports.NEVER_RENTED_FILMS_SQL),
    ("overdue_rentals", reports.overdue_rentals, reports.OVERDUE_RENTALS_SQL),
    ("rental_late_arrivals", reports.rental_late_arrivals, reports.RENTAL_LATE_ARRIVALS_SQL),
    ("running_rentals_by_customer", reports.running_rentals_by_customer, reports.RUNNING_RENTALS_BY_CUSTOMER_SQL),
    ("store_daily_moving_average", reports.store_daily_moving_average, reports.STORE_DAILY_MOVING_AVERAGE_SQL),
    ("customer_cohorts", reports.customer_cohorts, reports.CUSTOMER_COHORTS_SQL),
    ("rentals_calendar_rollup", reports.rentals_calendar_rollup, reports.RENTALS_CALENDAR_ROLLUP_SQL),
    ("rentals_location_rollup", reports.rentals_location_rollup, reports.RENTALS_LOCATION_ROLLUP_SQL),
    ("rentals_language_rating_cube", reports.rentals_language_rating_cube, reports.RENTALS_LANGUAGE_RATING_CUBE_SQL),
    ("scan_query", reports.scan_query, reports.SCAN_QUERY_SQL),
    ("rental_current", current.rental_current, current.RENTAL_CURRENT_SQL),
    ("renter_current", current.renter_current, current.RENTER_CURRENT_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, query, sql):
    assert_same_rows(query(spark, sf001), duck(sf001, sql))


def test_audit_sample_is_reproducible_split_free_and_about_one_percent(spark, sf001):
    import math

    from pyspark.sql import functions as F

    from reelhouse.sources.tables import parquet_sources

    rental = parquet_sources(spark, sf001)["rental"]
    current_rows = duck(sf001, current.RENTAL_CURRENT_SQL)
    n = len(current_rows.rows)
    sample = reports.build_rental_audit_sample(rental)
    got = sorted(tuple(r) for r in sample.collect())
    assert got == sorted(tuple(r) for r in reports.rental_audit_sample(spark, sf001).collect())
    assert abs(len(got) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    by_id = {r[0]: r for r in current_rows.rows}
    assert all(tuple(r) == tuple(by_id[r[0]]) for r in got)
    halves = [rental.where(F.col("last_update") < "2024-01-01"), rental.where(F.col("last_update") >= "2024-01-01")]
    split_ids = set()
    for part in halves:
        split_ids |= {r.rental_id for r in reports.build_rental_audit_sample(part).select("rental_id").collect()}
    assert split_ids == {r[0] for r in got}
