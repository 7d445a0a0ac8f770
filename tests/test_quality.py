import os

import duckdb
import pyarrow.parquet as pq

from reelhouse.plans import approx, quality, reconcile
from reelhouse.plans.current import RENTAL_CURRENT_SQL
from reelhouse.sources.declared import SOURCE_TABLES
from reelhouse.sources.tables import FrameSources, parquet_sources
from tests.oracle import assert_same_rows, duck


def test_fact_loss_report_matches_sql(spark, sf001):
    assert_same_rows(reconcile.fact_loss_report(spark, sf001), duck(sf001, reconcile.FACT_LOSS_REPORT_SQL))


def test_name_fanout_report_matches_sql(spark, sf001):
    assert_same_rows(reconcile.name_fanout_report(spark, sf001), duck(sf001, reconcile.NAME_FANOUT_REPORT_SQL))


def test_rental_quarantine_matches_sql_and_splits_all_rows(spark, sf001):
    got = quality.rental_quarantine(spark, sf001)
    assert_same_rows(got, duck(sf001, quality.RENTAL_QUARANTINE_SQL))
    assert set(r.reason for r in got.select("reason").distinct().collect()) <= set(quality.QUARANTINE_REASONS)


def test_clean_and_quarantined_rentals_add_up_and_either_may_be_empty(spark, sf0001, tmp_path):
    src = parquet_sources(spark, sf0001)
    clean, broken = quality.quarantine_rentals(src, str(tmp_path / "all"))
    assert clean.columns == src["rental"].columns
    assert sorted(clean.unionByName(broken.drop("reason")).collect(), key=str) == sorted(src["rental"].collect(), key=str)
    tables = {t: src[t] for t in ("inventory", "renter", "staff")}
    clean, broken = quality.quarantine_rentals(FrameSources(spark, {"rental": clean, **tables}), str(tmp_path / "clean"))
    assert broken.count() == 0 and clean.count() > 0
    none = FrameSources(spark, {"rental": clean.limit(0), **tables})
    assert [t.count() for t in quality.quarantine_rentals(none, str(tmp_path / "none"))] == [0, 0]


def test_source_quality_report_matches_brute_force(spark, sf0001):
    got = {(r.table_name, r.column_name): r for r in quality.source_quality_report(spark, sf0001).collect()}
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(sf0001, f"{t}.parquet")
        cols = pq.read_schema(path).names
        for i, c in enumerate(cols):
            rows, nulls, distinct = con.execute(
                f'SELECT count(*), count(*) - count("{c}"), count(DISTINCT "{c}") FROM read_parquet(\'{path}\')'
            ).fetchone()
            r = got[(t, c)]
            assert (r.row_count, r.null_count, r.distinct_count) == (rows, nulls, distinct), (t, c)
            if i == 0:
                dups = con.execute(
                    f'SELECT count(*) FROM (SELECT "{c}" FROM read_parquet(\'{path}\') WHERE "{c}" IS NOT NULL '
                    f'GROUP BY 1 HAVING count(*) > 1)'
                ).fetchone()[0]
                assert r.duplicate_keys == dups
            else:
                assert r.duplicate_keys is None
    assert len(got) == sum(len(pq.read_schema(os.path.join(sf0001, f"{t}.parquet")).names) for t in SOURCE_TABLES)


def _rc_sql(body):
    return f"WITH rc AS ({RENTAL_CURRENT_SQL})\n{body}"


def test_approx_distinct_customers_within_error(spark, sf001):
    exact = dict(duck(sf001, _rc_sql(
        "SELECT CAST(date_trunc('month', rental_date) AS DATE), count(DISTINCT customer_id) FROM rc "
        "WHERE customer_id IS NOT NULL GROUP BY 1")).rows)
    got = dict(tuple(r) for r in approx.approx_distinct_customers_by_month(spark, sf001).collect())
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= approx.max_abs_error(n)


def test_approx_quantiles_within_rank_error(spark, sf001):
    hours = duck(sf001, _rc_sql(
        "SELECT i.store_id, datediff('microsecond', rc.rental_date, rc.return_date) / 3600000000.0 "
        "FROM rc JOIN inventory i ON rc.inventory_id = i.inventory_id "
        "WHERE rc.return_date IS NOT NULL AND rc.return_date >= rc.rental_date")).rows
    by_store = {}
    for s, h in hours:
        by_store.setdefault(s, []).append(h)
    got = approx.approx_rental_hours_quantiles(spark, sf001).collect()
    assert {r.store_id for r in got} == set(by_store)
    for r in got:
        values = sorted(by_store[r.store_id])
        n = len(values)
        assert r.returned == n
        for q, est in zip(approx.QUANTILES, (r.p50_hours, r.p90_hours, r.p99_hours)):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - est) < 1e-9]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_approx_top_films_bounds(spark, sf001):
    counts = dict(duck(sf001, _rc_sql(
        "SELECT i.film_id, count(*) FROM rc JOIN inventory i ON rc.inventory_id = i.inventory_id GROUP BY 1")).rows)
    n = sum(counts.values())
    got = dict(tuple(r) for r in approx.approx_top_films(spark, sf001).collect())
    for film, c in counts.items():
        if c >= 0.001 * n:
            assert film in got
        if c < 0.0005 * n:
            assert film not in got
    for film, est in got.items():
        assert abs(est - counts[film]) <= approx.heavy_hitter_tolerance(n)
