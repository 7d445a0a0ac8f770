from datetime import date

import pytest

from reelhouse.plans.star import build_star
from tests.fixtures import edge_sources


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def test_edge_dimensions(spark):
    star = build_star(edge_sources(spark))
    assert sorted(map(tuple, star.dim_customer.collect()), key=key) == sorted(
        [(1, "Ada Lee", "a@x"), (2, None, "b@x"), (3, "Cy Ng", "c@x"), (3, "Cy Ng", None)], key=key
    )
    assert sorted(map(tuple, star.dim_staff.collect()), key=key) == sorted(
        [(1, "Sam Roe", "s1@x"), (2, "Sam Roe", "s2@x"), (3, "Kit Poe", "s3@x"), (4, "Max Fox", "s4@x"),
         (5, None, "s5@x")], key=key
    )
    assert sorted(map(tuple, star.dim_store.collect()), key=key) == sorted(
        [(10, "Sam Roe", "1 Main St", "Avon", "North", "Utopia"), (20, "Sam Roe", "1 Main St", "Avon", "North", "Utopia"),
         (30, "Kit Poe", "1 Main St", "Avon", "North", "Utopia"), (50, None, "1 Main St", "Avon", "North", "Utopia")],
        key=key,
    )
    assert rows(star.dim_film) == [(1, "PG", 90, 3, "English", 2006, "Alpha")]
    assert rows(star.dim_date) == [
        (20040229, date(2004, 2, 29), 1, 2004, 2, 29),
        (20050331, date(2005, 3, 31), 1, 2005, 3, 31),
        (20050401, date(2005, 4, 1), 2, 2005, 4, 1),
    ]


def test_edge_fact(spark):
    fact = build_star(edge_sources(spark)).fact_rental
    assert rows(fact) == sorted(
        [
            (1, 20050331, 30, 1, 3, 2),   # two copies, both ends of one day
            (1, 20050401, 10, 1, 1, 1),   # clerk name shared by two managers
            (1, 20050401, 20, 1, 1, 1),
            (404, 20050401, 30, 1, 3, 1),  # unknown customer kept
            (2, 20050401, 30, 1, 3, 0),   # NULL rental id counts 0
            (3, 20050401, 50, 1, 5, 1),   # NULL name matches NULL manager name
        ]
    )


def test_repeated_store_row_doubles_counts(spark):
    stores = [dict(store_id=30, manager_staff_id=3, address_id=100)] * 2
    star = build_star(edge_sources(spark, store_rows=stores))
    assert star.dim_store.count() == 2
    assert rows(star.fact_rental.where("sk_customer = 1 AND sk_date = 20050331")) == [(1, 20050331, 30, 1, 3, 4)]


def test_extra_source_columns_change_nothing(spark):
    src = edge_sources(spark)
    from pyspark.sql import functions as F

    widened = {t: src.raw(t).withColumn("extra_note", F.lit("x")) for t in src.frames}
    from reelhouse.sources.tables import FrameSources

    assert rows(build_star(FrameSources(spark, widened)).fact_rental) == rows(build_star(src).fact_rental)


def test_null_rental_date_fails(spark):
    bad = [dict(rental_id=1, rental_date=None, inventory_id=11, customer_id=1, staff_id=3)]
    star = build_star(edge_sources(spark, rental_rows=bad))
    with pytest.raises(Exception, match="rental_date is NULL"):
        star.dim_date.collect()
    with pytest.raises(Exception, match="rental_date is NULL"):
        star.fact_rental.collect()


def test_builders_use_no_python_udf_or_cartesian_product(spark):
    star = build_star(edge_sources(spark))
    for df in star.as_dict().values():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
