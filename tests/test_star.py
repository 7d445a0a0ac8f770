import pytest

from reelhouse.plans import star
from tests.oracle import assert_same_rows, duck

CASES = [
    ("dim_customer", star.dim_customer, star.DIM_CUSTOMER_SQL),
    ("dim_staff", star.dim_staff, star.DIM_STAFF_SQL),
    ("dim_store", star.dim_store, star.DIM_STORE_SQL),
    ("dim_film", star.dim_film, star.DIM_FILM_SQL),
    ("dim_date", star.dim_date, star.DIM_DATE_SQL),
    ("fact_rental", star.fact_rental, star.FACT_RENTAL_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_star_table_matches_sql(spark, sf001, name, query, sql):
    assert_same_rows(query(spark, sf001), duck(sf001, sql))


def test_group_count_ordered_is_sorted(spark, sf0001):
    got = star.group_count_ordered(spark, sf0001)
    assert_same_rows(got, duck(sf0001, star.GROUP_COUNT_ORDERED_SQL), ordered=True)
