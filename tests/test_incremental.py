import os

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import incremental, lake
from reelhouse.plans.star import FACT_RENTAL_SQL
from reelhouse.sources.declared import SOURCE_TABLES
from reelhouse.sources.tables import FrameSources, parquet_sources
from tests.oracle import assert_same_rows, duck
from tests.test_refresh import fresh_warehouse


def cut_sources(spark, src, cut):
    frames = {t: src.raw(t) for t in SOURCE_TABLES}
    frames["rental"] = frames["rental"].where(F.col("last_update") <= F.lit(cut))
    return FrameSources(spark, frames)


def test_incremental_runs_equal_full_fact(spark, sf0001, tmp_path):
    src, wh = parquet_sources(spark, sf0001), fresh_warehouse(spark, tmp_path)
    cuts = sorted(r[0] for r in src["rental"].select("last_update").distinct().collect())
    for cut in (cuts[len(cuts) // 4], cuts[len(cuts) // 2], cuts[len(cuts) // 2], cuts[-1]):
        part = cut_sources(spark, src, cut)
        incremental.fact_store(wh, "fact", part).catch_up(part["rental"])
    files = wh.read("fact").inputFiles()
    got = incremental.fact_store(wh, "fact", src).catch_up(src["rental"])
    assert wh.read("fact").inputFiles() == files  # nothing new: nothing written
    assert_same_rows(got, duck(sf0001, FACT_RENTAL_SQL))


def test_stopped_incremental_run_counts_nothing_twice(spark, sf0001, tmp_path, monkeypatch):
    src, wh = parquet_sources(spark, sf0001), fresh_warehouse(spark, tmp_path)
    cuts = sorted(r[0] for r in src["rental"].select("last_update").distinct().collect())
    half = cut_sources(spark, src, cuts[len(cuts) // 2])
    before = incremental.fact_store(wh, "fact", half).catch_up(half["rental"]).count()

    def stop(self, table, df, run=""):
        df.write.mode("overwrite").parquet(str(tmp_path / "half_written"))
        raise RuntimeError("stopped before publishing")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(type(wh), "publish", stop)
        incremental.fact_store(wh, "fact", src).catch_up(src["rental"])
    assert incremental.fact_store(wh, "fact", src).read().count() == before
    got = incremental.fact_store(wh, "fact", src).catch_up(src["rental"])
    assert_same_rows(got, duck(sf0001, FACT_RENTAL_SQL))


def test_registered_incremental_equals_full_fact(spark, sf0001):
    assert_same_rows(incremental.fact_rental_incremental(spark, sf0001), duck(sf0001, FACT_RENTAL_SQL))


def test_month_overwrite_replaces_only_touched_months(spark, sf001, tmp_path):
    src = parquet_sources(spark, sf001)
    path = str(tmp_path / "by_month")
    incremental.write_fact_by_month(incremental.fact_for_rentals(src, src["rental"]), path, "errorifexists")
    before = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("fact_month=")}
    months = incremental.overwrite_touched_months(src, path, incremental.RECENT_CUTOFF)
    assert months
    touched = {f"fact_month={m.year * 100 + m.month}" for m in months}
    after = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("fact_month=")}
    assert set(after) == set(before)
    for d in before:
        if d in touched:
            assert after[d] != before[d]
        else:
            assert after[d] == before[d]
    assert_same_rows(incremental.read_fact_by_month(spark, path), duck(sf001, FACT_RENTAL_SQL))


def test_registered_month_overwrite_equals_fact(spark, sf0001):
    assert_same_rows(incremental.fact_rental_month_overwrite(spark, sf0001), duck(sf0001, FACT_RENTAL_SQL))


def test_extract_sources_round_trip(spark, sf0001, tmp_path):
    src = parquet_sources(spark, sf0001)
    counts = dict(lake.extract(src, str(tmp_path / "lake")).collect())
    assert counts == dict(duck(sf0001, lake.EXTRACT_SOURCES_SQL).rows)
    for t in SOURCE_TABLES:
        copy = spark.read.parquet(str(tmp_path / "lake" / t))
        assert copy.exceptAll(src.read(t)).count() == 0 and src.read(t).exceptAll(copy).count() == 0


def test_extract_fails_on_type_mismatch(spark, tmp_path):
    bad = spark.createDataFrame([("x", "y", 1)], "country_id string, country string, other int")
    with pytest.raises(TypeError, match="country.country_id"):
        lake.extract(FrameSources(spark, {"country": bad}), str(tmp_path / "lake"), tables=["country"])


def test_month_export_round_trip(spark, sf001, tmp_path):
    path = str(tmp_path / "export")
    src = parquet_sources(spark, sf001)
    lake.export_by_month(src["rental"].limit(10), path)
    got = lake.export_by_month(src["rental"], path)
    assert_same_rows(got, duck(sf001, lake.RENTAL_MONTH_EXPORT_SQL))
    for d in os.listdir(path):
        if d.startswith("month_start="):
            assert d.endswith("-01")
