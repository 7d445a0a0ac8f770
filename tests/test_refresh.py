import uuid

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import definitions, refresh, star
from reelhouse.plans.refresh import STAR_TABLES, left_by_stopped_run, refresh_star
from reelhouse.sinks.writes import Warehouse, write_folder, write_table, write_to_schema
from reelhouse.sources.tables import parquet_sources
from tests.fixtures import edge_sources
from tests.oracle import assert_same_rows, duck


def fresh_warehouse(spark, tmp_path):
    return Warehouse(spark, f"wh_{uuid.uuid4().hex[:8]}", location=str(tmp_path / "wh.db"))


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_refresh_writes_six_tables_equal_to_builders(spark, sf0001, tmp_path):
    wh = fresh_warehouse(spark, tmp_path)
    counts = dict(refresh_star(parquet_sources(spark, sf0001), wh).collect())
    assert set(counts) == set(STAR_TABLES)
    sqls = {
        "dim_customer": star.DIM_CUSTOMER_SQL, "dim_staff": star.DIM_STAFF_SQL, "dim_store": star.DIM_STORE_SQL,
        "dim_film": star.DIM_FILM_SQL, "dim_date": star.DIM_DATE_SQL, "fact_rental": star.FACT_RENTAL_SQL,
    }
    for t, sql in sqls.items():
        expected = duck(sf0001, sql)
        assert counts[t] == len(expected.rows)
        assert_same_rows(wh.read(t), expected)
    assert wh.leftovers() == []


def test_second_refresh_leaves_identical_tables(spark, sf0001, tmp_path):
    wh = fresh_warehouse(spark, tmp_path)
    src = parquet_sources(spark, sf0001)
    refresh_star(src, wh)
    first = {t: sorted_rows(wh.read(t)) for t in STAR_TABLES}
    refresh_star(src, wh)
    assert {t: sorted_rows(wh.read(t)) for t in STAR_TABLES} == first


def test_resume_after_stopped_run(spark, sf0001, tmp_path):
    wh = fresh_warehouse(spark, tmp_path)
    wh.ensure_schema()
    src = parquet_sources(spark, sf0001)
    # A stopped run: an old table with other columns, a stale dimension and a half-written staging table.
    write_table(spark.range(5).withColumnRenamed("id", "old_col"), wh.qualified("dim_customer"), "replace")
    write_table(star.build_dim_staff(src["staff"]).limit(3), wh.qualified("dim_staff"), "replace")
    write_table(spark.range(2).withColumnRenamed("id", "partial"), wh.qualified("fact_rental__staging"), "replace")
    assert wh.leftovers() == ["fact_rental__staging"]
    counts = dict(refresh_star(src, wh).collect())
    assert wh.leftovers() == []
    assert counts["dim_customer"] == len(duck(sf0001, star.DIM_CUSTOMER_SQL).rows)
    assert_same_rows(wh.read("dim_staff"), duck(sf0001, star.DIM_STAFF_SQL))
    assert_same_rows(wh.read("fact_rental"), duck(sf0001, star.FACT_RENTAL_SQL))


def test_refresh_fails_on_null_rental_date_before_other_tables(spark, tmp_path):
    wh = fresh_warehouse(spark, tmp_path)
    bad = [dict(rental_id=1, rental_date=None, inventory_id=11, customer_id=1, staff_id=3)]
    with pytest.raises(Exception, match="rental_date is NULL"):
        refresh_star(edge_sources(spark, rental_rows=bad), wh)
    assert not wh.exists("dim_customer") and not wh.exists("fact_rental")


def test_write_modes(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", None), (2, None, "e")], "sk_customer bigint, name string, email string")
    target = str(tmp_path / "t")
    write_folder(spark.range(3).withColumnRenamed("id", "other"), target, "replace")
    write_folder(df, target, "replace")
    assert spark.read.parquet(target).columns == ["sk_customer", "name", "email"]
    assert spark.read.parquet(target).count() == 2
    write_folder(df, target, "append")
    assert spark.read.parquet(target).count() == 4
    with pytest.raises(Exception):
        write_folder(df, target, "fail")
    assert spark.read.parquet(target).count() == 4
    with pytest.raises(ValueError):
        write_folder(df, target, "upsert")


def test_catalog_write_modes_and_schema_creation(spark, tmp_path):
    schema = f"s_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([(1, "x")], "k bigint, v string")
    write_to_schema(spark, df, schema, "keep", "replace", location=str(tmp_path / "s.db"))
    got = write_to_schema(spark, df.union(df), schema, "t", "replace")
    assert got.count() == 2
    with pytest.raises(Exception):
        write_table(df, f"{schema}.t", "fail")
    write_table(df, f"{schema}.t", "append")
    assert spark.table(f"{schema}.t").count() == 3
    write_table(spark.range(1), f"{schema}.t", "replace")
    assert spark.table(f"{schema}.t").columns == ["id"]
    assert spark.table(f"{schema}.keep").count() == 1


@pytest.mark.parametrize("table", ["dim_customer", "dim_film"])
def test_single_table_writes_and_refreshes_take_turns(spark, tmp_path, table):
    wh, src = fresh_warehouse(spark, tmp_path), edge_sources(spark)
    built = star.build_dimensions(src)[table]
    wanted = sorted_rows(built)

    def write(df):
        return write_to_schema(spark, df, wh.schema, table, "replace", wh.location)

    assert sorted_rows(write(built)) == wanted
    write_table(spark.range(3), wh.qualified("other"), "replace")
    refresh_star(src, wh)
    assert sorted_rows(wh.read(table)) == wanted
    assert sorted_rows(write(built.union(built))) == sorted(wanted * 2, key=lambda r: tuple((v is None, str(v)) for v in r))
    refresh_star(src, wh)
    assert sorted_rows(write(built)) == wanted
    broken = built.withColumn(built.columns[0], F.raise_error(F.lit("stopped part way")).cast("long"))
    with pytest.raises(Exception, match="stopped part way"):
        write(broken)
    assert sorted_rows(wh.read(table)) == wanted
    assert wh.read("other").count() == 3 and set(STAR_TABLES) <= set(wh.tables())


def test_a_table_of_any_origin_can_be_replaced_and_grown(spark, tmp_path):
    wh = fresh_warehouse(spark, tmp_path)
    wh.ensure_schema()
    name = wh.qualified("t")
    spark.range(2).write.format("parquet").saveAsTable(name)
    for expected, mode in ((4, "replace"), (8, "append"), (4, "replace"), (8, "append")):
        write_table(spark.range(4), name, mode)
        assert wh.read("t").count() == expected
    spark.sql(f"DROP TABLE {name}")
    write_table(spark.range(1), name, "append")
    write_table(spark.range(1), name, "append")
    assert wh.read("t").count() == 2


def test_registered_write_queries(spark, sf0001):
    dim = duck(sf0001, star.DIM_CUSTOMER_SQL)
    assert_same_rows(refresh.write_replace(spark, sf0001), dim)
    assert_same_rows(refresh.write_fail_if_exists(spark, sf0001), dim)
    appended = refresh.write_append(spark, sf0001)
    counts = appended.groupBy("sk_customer", "name", "email").count()
    assert counts.where("count <> 2").count() == 0 and counts.count() == len(dim.rows)
    assert_same_rows(refresh.write_to_schema_dim_film(spark, sf0001), duck(sf0001, star.DIM_FILM_SQL))
    assert_same_rows(refresh.fact_rental_store_daily(spark, sf0001), duck(sf0001, refresh.FACT_RENTAL_STORE_DAILY_SQL))


def test_conform_passes_clean_table_and_fails_on_violations(spark, sf0001, sf001):
    expected = duck(sf0001, definitions.CONFORM_TO_DEFINITION_SQL)
    assert_same_rows(definitions.conform_to_definition(spark, sf0001), expected)
    clean = star.dim_film(spark, sf0001).where(
        "rating_code IS NOT NULL AND film_duration IS NOT NULL AND release_year IS NOT NULL AND length(title) <= 255"
    )
    conformed = definitions.conform(clean, "dim_film")
    assert dict(conformed.dtypes)["sk_film"] == "int"
    assert conformed.where(F.length("language") != 20).count() == 0
    with pytest.raises(Exception, match="dim_store.state"):
        definitions.conform(star.dim_store(spark, sf001).where("name IS NOT NULL"), "dim_store").collect()
    nulls = spark.createDataFrame([(1, None, "e")], "sk_customer bigint, name string, email string")
    with pytest.raises(Exception, match="dim_customer.name"):
        definitions.conform(nulls, "dim_customer").collect()
    big = spark.createDataFrame([(2**40, "n", "e")], "sk_customer bigint, name string, email string")
    with pytest.raises(Exception, match="out_of_range"):
        definitions.conform(big, "dim_customer").collect()


def test_validate_definitions_matches_sql(spark, sf001):
    assert_same_rows(definitions.validate_definitions(spark, sf001), duck(sf001, definitions.VALIDATE_DEFINITIONS_SQL))


def test_a_failed_publish_leaves_the_previous_table_in_place(spark, tmp_path):
    from pyspark.sql import functions as F

    wh = fresh_warehouse(spark, tmp_path)
    wh.ensure_schema()
    wh.publish("t", spark.range(3).withColumnRenamed("id", "k"))
    failing = spark.range(100).select(
        F.when(F.col("id") == 57, F.raise_error(F.lit("stopped part way"))).otherwise(F.col("id")).alias("k")
    )
    with pytest.raises(Exception, match="stopped part way"):
        wh.publish("t", failing)
    assert sorted(r.k for r in wh.read("t").collect()) == [0, 1, 2]
    wh.publish("t", spark.range(5).withColumnRenamed("id", "k"))
    assert wh.read("t").count() == 5 and wh.leftovers() == []


def test_tables_published_by_a_stopped_refresh_are_detected(spark, tmp_path, monkeypatch):
    wh, src = fresh_warehouse(spark, tmp_path), edge_sources(spark)
    refresh_star(src, wh)
    assert left_by_stopped_run(wh) == []

    def stop(*args):
        raise RuntimeError("stopped before the fact")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "build_fact_rental", stop)
        with pytest.raises(RuntimeError):
            refresh_star(src, wh)
    assert sorted(left_by_stopped_run(wh)) == sorted(set(STAR_TABLES) - {"fact_rental"})
    refresh_star(src, wh)
    assert left_by_stopped_run(wh) == []


def test_a_table_is_never_absent_while_it_is_replaced(spark, tmp_path, monkeypatch):
    wh = fresh_warehouse(spark, tmp_path)
    wh.ensure_schema()
    wh.publish("t", spark.range(3))
    begun = wh.read("t")
    steps, sql = [], type(spark).sql

    def watched(self, query, *args, **kwargs):
        out = sql(self, query, *args, **kwargs)
        steps.append(wh.exists("t") and wh.read("t").count())
        return out

    monkeypatch.setattr(type(spark), "sql", watched)
    wh.publish("t", wh.read("t").union(spark.range(2)))
    monkeypatch.undo()
    assert set(steps) == {3, 5} and wh.read("t").count() == 5
    assert begun.count() == 3
