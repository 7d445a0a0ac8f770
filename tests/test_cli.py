from reelhouse import cli
from reelhouse.session import RECOMMENDED_CONF


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("star_refresh", "fact_rental", "rental_visits", "film_copy_shortfall", "rental_stream_fact"):
        assert name in out


def test_run_writes_a_job_result(spark, sf0001, tmp_path):
    saved = {k: spark.conf.get(k, None) for k in RECOMMENDED_CONF}
    try:
        target = str(tmp_path / "dim_date")
        assert cli.main(["run", "dim_date", sf0001, "--output", target]) == 0
        assert spark.read.parquet(target).count() == cli.jobs()["dim_date"](spark, sf0001).count()
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_refresh_command_builds_the_six_tables(spark, sf0001, capsys):
    import uuid

    schema = f"cli_{uuid.uuid4().hex[:8]}"
    saved = {k: spark.conf.get(k, None) for k in RECOMMENDED_CONF}
    try:
        assert cli.main(["refresh", sf0001, "--schema", schema]) == 0
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    tables = {t.name for t in spark.catalog.listTables(schema)}
    assert tables == {"dim_customer", "dim_staff", "dim_store", "dim_film", "dim_date", "fact_rental"}
    assert "fact_rental" in capsys.readouterr().out
