"""Personal data of former customers. All customers that don't come from the tables are made up for the tests."""

import glob
from datetime import date, datetime

from pyspark.sql import functions as F

from reelhouse.plans import retention
from reelhouse.plans.star import build_dim_customer
from reelhouse.sinks.writes import Warehouse, default_warehouse
from reelhouse.sources.tables import parquet_sources
from tests.fixtures import frame
from tests.oracle import assert_same_rows, duck


def test_records_equal_sql_and_the_dimension_follows(spark, sf001):
    warehouse = default_warehouse(spark)
    warehouse.ensure_schema()
    dim = build_dim_customer(parquet_sources(spark, sf001)["renter"])
    warehouse.publish("dim_customer", dim)
    got = retention.customer_data_retention(spark, sf001)
    assert_same_rows(got, duck(sf001, retention.CUSTOMER_DATA_RETENTION_SQL))
    cleared = got.where("first_name IS NULL").select(F.col("customer_id").alias("sk_customer")).distinct()
    stored = warehouse.read("dim_customer")
    assert cleared.count() > 0
    assert stored.join(cleared, "sk_customer").where("name IS NOT NULL OR email IS NOT NULL").count() == 0
    assert stored.select("sk_customer").distinct().count() == dim.select("sk_customer").distinct().count()
    kept = dim.join(cleared, "sk_customer", "left_anti")
    assert kept.exceptAll(stored).count() == 0


def records(spark):
    old, new = date(2020, 1, 1), date(2025, 1, 1)
    person = dict(first_name=" Ann", last_name="Old", email="ANN@x", address_id=4)
    return frame(spark, "renter", [
        dict(customer_id=1, create_date=old, **person),
        dict(customer_id=1, create_date=old, **person),
        dict(customer_id=2, create_date=old, **person),
        dict(customer_id=3, create_date=old, **person),
        dict(customer_id=3, create_date=new, last_update=datetime(2025, 1, 1), **person),
    ])


def test_running_again_on_the_result_changes_nothing(spark):
    rc = frame(spark, "rental", [
        dict(rental_id=1, customer_id=1, rental_date=datetime(2024, 12, 31, 23, 59, 59)),
        dict(rental_id=2, customer_id=2, rental_date=datetime(2025, 1, 1)),
    ])
    once = retention.build_retained_records(records(spark), retention.active_customers(records(spark), rc))
    again = retention.build_retained_records(once, retention.active_customers(once, rc))
    for got in (once, again):
        rows = sorted((r.customer_id, r.first_name, r.email, r.address_id) for r in got.collect())
        assert rows == [(1, None, None, None), *[(c, " Ann", "ANN@x", 4) for c in (2, 3, 3)]]


def test_no_file_of_the_table_keeps_a_removed_value(spark, tmp_path):
    warehouse = Warehouse(spark, "retention_test", str(tmp_path / "db"))
    warehouse.ensure_schema()
    warehouse.publish("people", spark.createDataFrame([(1, "Ann")], "id long, name string"))
    retention.replace_without_trace(warehouse, "people", spark.createDataFrame([(1, None)], "id long, name string"))
    files = glob.glob(f"{tmp_path}/db/**/*.parquet", recursive=True)
    assert files and spark.read.parquet(*files).where("name IS NOT NULL").count() == 0
    assert [tuple(r) for r in warehouse.read("people").collect()] == [(1, None)]
