"""All rentals here that don't come from the tables are made up for the tests."""

from datetime import datetime

import pytest

from reelhouse.sinks.files import move_into
from reelhouse.streaming import alerts
from reelhouse.streaming.rentals import rental_stream
from tests.fixtures import frame
from tests.oracle import assert_same_rows, duck

at = datetime.fromisoformat


def test_alerts_equal_sql(spark, sf0001):
    assert_same_rows(alerts.overdue_rental_alerts(spark, sf0001), duck(sf0001, alerts.OVERDUE_RENTAL_ALERTS_SQL))


def rental(number, last_update, returned=None, copy=1, customer=5):
    return dict(rental_id=number, rental_date=at("2024-05-01 10:00"), inventory_id=copy, customer_id=customer,
                return_date=returned and at(returned), last_update=at(last_update))


WAVES = [
    [rental(1, "2024-05-01 10:00"), rental(2, "2024-05-01 10:00"), rental(3, "2024-05-01 10:00", copy=9)],
    # Rental 2 comes back in time. Rental 4 is reported only after it was due, and rental 5 with its return.
    [rental(2, "2024-05-03 09:00", "2024-05-03 09:00"), rental(4, "2024-05-04 12:00", customer=None),
     rental(5, "2024-05-04 12:00", "2024-05-04 11:00")],
    # Rental 1 comes back late and is reported as out once more; rental 4 arrives again.
    [rental(1, "2024-05-05 09:00", "2024-05-05 09:00"), rental(1, "2024-05-06 09:00"), rental(4, "2024-05-04 12:00")],
]


def land(spark, tmp_path, wave, landing):
    staged = str(tmp_path / f"wave{wave}")
    frame(spark, "rental", WAVES[wave]).coalesce(1).write.parquet(staged)
    move_into(spark, spark.read.parquet(staged).inputFiles()[0], landing)


def test_each_late_rental_is_alerted_once_over_several_runs(spark, tmp_path):
    inventory = frame(spark, "inventory", [dict(inventory_id=1, film_id=7, store_id=2)])
    film = frame(spark, "film", [dict(film_id=7, rental_duration=3)])
    landing, due = str(tmp_path / "landing"), at("2024-05-04 10:00")
    first = (1, 5, 7, due, due)
    second = (4, None, 7, due, at("2024-05-04 12:00"))
    for wave, wanted in enumerate([[], [first, second], [first, second]]):
        land(spark, tmp_path, wave, landing)
        got = alerts.run_overdue_alerts(rental_stream(spark, landing), inventory, film, str(tmp_path / "run"))
        assert sorted(tuple(r) for r in got.collect()) == wanted


def test_a_repeated_batch_replaces_its_own_alerts(spark, tmp_path, monkeypatch):
    allowed = spark.createDataFrame([(1, 7, 3)], "inventory_id long, film_id long, rental_duration int")
    store = alerts.OverdueAlerts(spark, str(tmp_path / "store"), allowed)
    store.take(frame(spark, "rental", WAVES[0]), 0)
    calls = []

    def stop_after_alerts(before=None):
        calls.append(before)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return alerts.OverdueAlerts.alerts(store, before)

    monkeypatch.setattr(store, "alerts", stop_after_alerts)
    with pytest.raises(RuntimeError, match="stopped"):
        store.take(frame(spark, "rental", WAVES[1]), 1)
    monkeypatch.undo()
    store.take(frame(spark, "rental", WAVES[1]), 1)
    store.take(frame(spark, "rental", WAVES[2]), 2)
    assert sorted(r.rental_id for r in store.alerts().collect()) == [1, 4]
