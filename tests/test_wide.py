from pyspark.sql import functions as F

from reelhouse.plans import reconcile, wide
from reelhouse.plans.star import build_star
from tests.fixtures import edge_sources
from tests.oracle import assert_same_rows, duck


def test_wide_table_and_key_check_match_sql(spark, sf001):
    assert_same_rows(wide.rental_fact_flat(spark, sf001), duck(sf001, wide.RENTAL_FACT_FLAT_SQL))
    assert_same_rows(reconcile.star_key_check(spark, sf001), duck(sf001, reconcile.STAR_KEY_CHECK_SQL))


def test_repeated_stores_and_unknown_customers_keep_the_fact_rows(spark):
    stores = [dict(store_id=30, manager_staff_id=3, address_id=100)] * 2
    src = edge_sources(spark, store_rows=stores)
    star = build_star(src)
    flat = wide.build_rental_fact_flat(star, src["renter"])
    fact = {tuple(r) for r in star.fact_rental.collect()}
    assert {tuple(r)[:6] for r in flat.collect()} == fact and flat.count() == len(fact)
    assert flat.where("sk_customer = 404").first().customer_name is None

    found = {r.dimension: r for r in reconcile.build_star_key_check(star).collect()}
    rentals = sum(r[5] for r in fact)
    assert (found["dim_store"].repeated_keys, found["dim_store"].repeated_rentals) == (1, rentals)
    assert found["dim_customer"].missing_keys == 1
    assert found["dim_date"].missing_keys == found["dim_date"].repeated_keys == 0


def test_key_check_of_an_empty_fact_lists_every_dimension(spark):
    star = build_star(edge_sources(spark))
    star.fact_rental = star.fact_rental.where(F.lit(False))
    rows = [tuple(r) for r in reconcile.build_star_key_check(star).collect()]
    assert sorted(rows) == [(d, 0, 0, 0, 0, 0) for d in sorted(reconcile.DIMENSION_KEYS)]
