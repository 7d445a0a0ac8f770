import uuid

import pytest

from reelhouse.plans import star
from reelhouse.sources.declared import SOURCE_TABLES, declared_schema
from reelhouse.sources.tables import CatalogSources, parquet_sources
from tests.oracle import assert_same_rows, duck


def test_catalog_tables_build_the_same_fact(spark, sf0001, tmp_path):
    schema = f"src_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{tmp_path / 'src.db'}'")
    files = parquet_sources(spark, sf0001)
    for t in SOURCE_TABLES:
        files.raw(t).write.saveAsTable(f"{schema}.{t}")
    fact = star.build_star(CatalogSources(spark, schema)).fact_rental
    assert_same_rows(fact, duck(sf0001, star.FACT_RENTAL_SQL))


def test_reads_apply_declared_types_and_tolerate_extra_columns(spark, sf0001):
    df = parquet_sources(spark, sf0001)["film"]
    assert df.schema == declared_schema("film")


def test_a_narrower_integer_column_is_widened(spark, tmp_path):
    # A made-up country row stored with a 32-bit id.
    spark.createDataFrame([(1, "Utopia", None)], "country_id int, country string, last_update timestamp_ntz").write.parquet(
        str(tmp_path / "country.parquet")
    )
    df = parquet_sources(spark, str(tmp_path))["country"]
    assert dict(df.dtypes)["country_id"] == "bigint" and df.count() == 1


def test_a_missing_column_is_refused(spark, tmp_path):
    # A made-up country table that lacks its last_update column.
    spark.createDataFrame([(1, "Utopia")], "country_id bigint, country string").write.parquet(
        str(tmp_path / "country.parquet")
    )
    with pytest.raises(TypeError, match="country.last_update: missing"):
        parquet_sources(spark, str(tmp_path))["country"]
