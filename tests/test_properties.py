import pytest

from reelhouse.plans import reports, sequences, star


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize(
    "query", [star.fact_rental, star.dim_store, reports.customer_rfm, sequences.rental_visits, reports.staff_monthly_rank]
)
def test_partition_counts_do_not_change_results(spark, sf0001, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        results = []
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(rows(query(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert results[0] == results[1]


@pytest.mark.parametrize("zone", ["Pacific/Apia", "America/St_Johns"])
def test_session_time_zone_does_not_shift_days(spark, sf0001, zone):
    from tests.oracle import assert_same_rows, duck

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert_same_rows(star.dim_date(spark, sf0001), duck(sf0001, star.DIM_DATE_SQL))
        assert_same_rows(sequences.rental_visits(spark, sf0001), duck(sf0001, sequences.RENTAL_VISITS_SQL))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
