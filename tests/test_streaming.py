from reelhouse.plans.star import FACT_RENTAL_SQL
from reelhouse.sinks.files import move_into, path_exists
from reelhouse.sources.tables import parquet_sources
from reelhouse.streaming import rentals
from reelhouse.streaming.landing import LandingIngest
from tests.oracle import assert_same_rows, duck


def split_rental(spark, sf, folder, n=6):
    """The rental table as n files in arrival order."""
    rental = spark.read.parquet(f"{sf}/rental.parquet")
    rental.repartitionByRange(n, "last_update", "rental_id").write.parquet(folder)
    return sorted(spark.read.parquet(folder).inputFiles())


def test_fact_stream_with_restart_equals_fact(spark, sf0001, tmp_path):
    files = split_rental(spark, sf0001, str(tmp_path / "staged"))
    landing = str(tmp_path / "landing")
    src = parquet_sources(spark, sf0001)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for f in files[:3]:
        move_into(spark, f, landing)
    partial = rentals.run_fact_stream(rentals.rental_stream(spark, landing, files_per_batch=2), src, sink, ckpt)
    assert partial.count() > 0
    for f in files[3:]:
        move_into(spark, f, landing)
    final = rentals.run_fact_stream(rentals.rental_stream(spark, landing, files_per_batch=2), src, sink, ckpt)
    assert_same_rows(final, duck(sf0001, FACT_RENTAL_SQL))
    again = rentals.run_fact_stream(rentals.rental_stream(spark, landing), src, sink, ckpt)
    assert_same_rows(again, duck(sf0001, FACT_RENTAL_SQL))


def test_registered_fact_stream_equals_fact(spark, sf0001):
    assert_same_rows(rentals.rental_stream_fact(spark, sf0001), duck(sf0001, FACT_RENTAL_SQL))


def test_daily_store_stream_counts_each_rental_once(spark, sf0001, tmp_path):
    files = split_rental(spark, sf0001, str(tmp_path / "staged"))
    landing = str(tmp_path / "landing")
    inv = parquet_sources(spark, sf0001)["inventory"]
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for f in files[:2]:
        move_into(spark, f, landing)
    rentals.run_daily_store_stream(rentals.rental_stream(spark, landing), inv, sink, ckpt)
    for f in files[2:]:
        move_into(spark, f, landing)
    got = rentals.run_daily_store_stream(rentals.rental_stream(spark, landing), inv, sink, ckpt)
    assert_same_rows(got, duck(sf0001, rentals.RENTAL_STREAM_DAILY_STORE_SQL))
    assert_same_rows(rentals.rental_stream_daily_store(spark, sf0001), duck(sf0001, rentals.RENTAL_STREAM_DAILY_STORE_SQL))


def test_landing_ingest_sets_bad_files_aside_and_restarts(spark, sf0001, tmp_path):
    files = split_rental(spark, sf0001, str(tmp_path / "staged"))
    # A made-up file with a text rental_id that breaks the declared schema.
    spark.createDataFrame([("x", 1)], "rental_id string, customer_id bigint").coalesce(1).write.parquet(
        str(tmp_path / "bad")
    )
    bad = spark.read.parquet(str(tmp_path / "bad")).inputFiles()[0]
    landing, rejected = str(tmp_path / "landing"), str(tmp_path / "rejected")
    ingest = LandingIngest(spark, landing, str(tmp_path / "raw"), rejected, str(tmp_path / "ckpt"), files_per_batch=2)
    for f in files[:2] + [bad]:
        move_into(spark, f, landing)
    ingest.run_available()
    for f in files[2:]:
        move_into(spark, f, landing)
    ingest.run_available()
    ingest.run_available()
    raw = ingest.read_raw()
    rental = parquet_sources(spark, sf0001)["rental"]
    assert raw.count() == rental.count()
    assert raw.exceptAll(rental).count() == 0 and rental.exceptAll(raw).count() == 0
    assert path_exists(spark, f"{rejected}/{bad.rsplit('/', 1)[1]}")


def test_upsert_sink_compaction_keeps_latest_values(spark, tmp_path):
    from reelhouse.sinks.upserts import KeyedUpsertSink

    sink = KeyedUpsertSink(spark, str(tmp_path / "sink"), ["k"])
    sink.write_batch(spark.createDataFrame([(1, 10), (2, 20)], "k int, v int"), 0)
    sink.write_batch(spark.createDataFrame([(1, 11)], "k int, v int"), 1)
    sink.compact()
    sink.write_batch(spark.createDataFrame([(2, 22)], "k int, v int"), 2)  # stopped part way through
    sink.write_batch(spark.createDataFrame([(2, 22), (3, 30)], "k int, v int"), 2)  # the replay replaces it
    assert sorted(tuple(r) for r in sink.read().collect()) == [(1, 11), (2, 22), (3, 30)]
    sink.compact()
    sink.compact()  # nothing new: the base stays as it is
    assert sorted(tuple(r) for r in sink.read().collect()) == [(1, 11), (2, 22), (3, 30)]


def test_daily_store_stream_counts_versions_repeats_and_late_rows_right(spark, tmp_path):
    from datetime import datetime

    from tests.fixtures import frame

    d = datetime.fromisoformat
    inventory = frame(spark, "inventory", [dict(inventory_id=1, film_id=1, store_id=7)])
    waves = [
        [dict(rental_id=1, rental_date=d("2024-05-01 10:00"), inventory_id=1, last_update=d("2024-05-01 10:00")),
         dict(rental_id=2, rental_date=d("2024-05-01 11:00"), inventory_id=1, last_update=d("2024-05-01 11:00"))],
        # Second version of rental 1, an exact repeat of rental 2, and a row for 1 March arriving in May.
        [dict(rental_id=1, rental_date=d("2024-05-01 10:00"), inventory_id=1, return_date=d("2024-05-03 09:00"),
              last_update=d("2024-05-03 09:00")),
         dict(rental_id=2, rental_date=d("2024-05-01 11:00"), inventory_id=1, last_update=d("2024-05-01 11:00")),
         dict(rental_id=3, rental_date=d("2024-03-01 12:00"), inventory_id=1, last_update=d("2024-05-04 08:00")),
         dict(rental_id=4, rental_date=d("2024-05-02 12:00"), inventory_id=None, last_update=d("2024-05-04 08:00"))],
    ]
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for i, rows in enumerate(waves):
        staged = str(tmp_path / f"wave{i}")
        frame(spark, "rental", rows).coalesce(1).write.parquet(staged)
        move_into(spark, spark.read.parquet(staged).inputFiles()[0], landing)
        got = rentals.run_daily_store_stream(rentals.rental_stream(spark, landing), inventory, sink, ckpt)
    assert sorted(tuple(r) for r in got.collect()) == [(d("2024-03-01").date(), 7, 1), (d("2024-05-01").date(), 7, 2)]
