"""Hand-made awkward rows for rules that clean data never exercises."""

import re
from datetime import datetime

from reelhouse.plans import operations, sequences
from reelhouse.plans.current import build_rental_current
from tests.fixtures import frame
from tests.oracle import assert_same_rows, duck

D = datetime.fromisoformat


def test_latest_version_prefers_later_delivery_then_a_return_then_the_later_return(spark):
    rows = [
        dict(rental_id=1, rental_date=D("2024-01-01 10:00"), return_date=None, last_update=D("2024-01-01 10:00")),
        dict(rental_id=1, rental_date=D("2024-01-01 10:00"), return_date=D("2024-01-03 10:00"), last_update=D("2024-01-03 10:00")),
        dict(rental_id=2, rental_date=D("2024-01-01 10:00"), return_date=None, last_update=D("2024-01-05 00:00")),
        dict(rental_id=2, rental_date=D("2024-01-01 10:00"), return_date=D("2024-01-02 10:00"), last_update=D("2024-01-05 00:00")),
        dict(rental_id=3, rental_date=D("2024-01-01 10:00"), return_date=D("2024-01-02 10:00"), last_update=D("2024-01-05 00:00")),
        dict(rental_id=3, rental_date=D("2024-01-01 10:00"), return_date=D("2024-01-04 10:00"), last_update=D("2024-01-05 00:00")),
        dict(rental_id=4, rental_date=D("2024-01-01 10:00"), return_date=None, last_update=D("2024-01-05 00:00")),
        dict(rental_id=4, rental_date=D("2024-01-01 10:00"), return_date=None, last_update=D("2024-01-05 00:00")),
    ]
    got = {r.rental_id: r.return_date for r in build_rental_current(frame(spark, "rental", rows)).collect()}
    assert got == {1: D("2024-01-03 10:00"), 2: D("2024-01-02 10:00"), 3: D("2024-01-04 10:00"), 4: None}


def test_versions_are_compared_by_columns_carried_once(spark):
    plan = build_rental_current(frame(spark, "rental", []))._jdf.queryExecution().optimizedPlan().toString()
    columns = re.findall(r"#\d+", re.search(r"max\(struct\((.*?)\)\)", plan)[1])
    assert len(columns) == len(set(columns)) == 6


def test_day_end_counts_with_odd_returns_match_sql(spark, tmp_path):
    t = D
    rentals = [
        dict(rental_id=1, rental_date=t("2021-12-30 10:00"), inventory_id=1, return_date=t("2022-01-03 09:00")),
        dict(rental_id=2, rental_date=t("2022-01-01 10:00"), inventory_id=1, return_date=t("2022-01-01 18:00")),
        dict(rental_id=3, rental_date=t("2022-01-01 23:59:59"), inventory_id=2, return_date=t("2022-01-02 00:00")),
        dict(rental_id=4, rental_date=t("2022-01-02 12:00"), inventory_id=2, return_date=t("2022-01-01 12:00")),
        dict(rental_id=5, rental_date=t("2025-12-30 12:00"), inventory_id=3, return_date=None),
        dict(rental_id=6, rental_date=t("2022-01-02 08:00"), inventory_id=3, return_date=t("2022-01-04 08:00")),
        dict(rental_id=7, rental_date=t("2022-01-02 08:00"), inventory_id=99, return_date=None),
    ]
    inventory = [dict(inventory_id=1, film_id=10, store_id=1), dict(inventory_id=2, film_id=10, store_id=1),
                 dict(inventory_id=3, film_id=20, store_id=2)]
    frame(spark, "rental", rentals).coalesce(1).write.parquet(str(tmp_path / "rental.parquet"))
    frame(spark, "inventory", inventory).coalesce(1).write.parquet(str(tmp_path / "inventory.parquet"))
    rc = build_rental_current(spark.read.parquet(str(tmp_path / "rental.parquet")))
    inv = spark.read.parquet(str(tmp_path / "inventory.parquet"))
    assert_same_rows(
        sequences.build_open_rentals_end_of_day(rc, inv), duck(str(tmp_path), sequences.OPEN_RENTALS_END_OF_DAY_SQL)
    )
    assert_same_rows(
        operations.build_film_copy_shortfall(rc, inv), duck(str(tmp_path), operations.FILM_COPY_SHORTFALL_SQL)
    )
