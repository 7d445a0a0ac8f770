"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io
import re

from reelhouse.plans import reports, star


def physical(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scan_query_pushes_the_date_range_into_the_scan(spark, sf0001):
    plan = physical(reports.scan_query(spark, sf0001))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(rental_date,2024-01-01T00:00\)", plan)
    assert re.search(r"PushedFilters: \[.*LessThan\(rental_date,2025-01-01T00:00\)", plan)
    assert "ReadSchema: struct<rental_id:bigint,rental_date:timestamp_ntz,customer_id:bigint>" in plan


def test_reports_read_only_the_rental_columns_they_need(spark, sf0001):
    plan = physical(reports.daily_active_customers(spark, sf0001))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "inventory_id" not in schema and "staff_id" not in schema


def test_fact_reads_rentals_once_and_shuffles_them_once(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(star.fact_rental(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    tree = plan.split("\n\n")[0]
    assert plan.count("sf0.001/rental.parquet") == 1
    assert "SortMergeJoin" not in tree and "CartesianProduct" not in tree
    # Above the first broadcast, the only shuffle is the final five-key count.
    top = tree.split("BroadcastExchange")[0]
    assert top.count("Exchange") == 1
