from datetime import datetime

import pytest

from reelhouse.plans import customers, films, operations
from reelhouse.plans.current import build_rental_current
from reelhouse.sources.tables import parquet_sources
from tests.fixtures import frame
from tests.oracle import assert_same_rows, duck

D = datetime.fromisoformat

CASES = [
    ("late_returns_by_store_month", operations.late_returns_by_store_month, operations.LATE_RETURNS_BY_STORE_MONTH_SQL),
    ("film_copy_shortfall", operations.film_copy_shortfall, operations.FILM_COPY_SHORTFALL_SQL),
    ("fact_rental_by_store_month", operations.fact_rental_by_store_month, operations.FACT_RENTAL_BY_STORE_MONTH_SQL),
    ("customer_reactivation", operations.customer_reactivation, operations.CUSTOMER_REACTIVATION_SQL),
    ("rental_month_completeness", operations.rental_month_completeness, operations.RENTAL_MONTH_COMPLETENESS_SQL),
    ("copy_custody_conflicts", operations.copy_custody_conflicts, operations.COPY_CUSTODY_CONFLICTS_SQL),
    ("film_copy_payback", operations.film_copy_payback, operations.FILM_COPY_PAYBACK_SQL),
    ("store_staffing_gaps", operations.store_staffing_gaps, operations.STORE_STAFFING_GAPS_SQL),
    ("film_copy_transfers", operations.film_copy_transfers, operations.FILM_COPY_TRANSFERS_SQL),
    ("film_rating_mix_by_country", films.film_rating_mix_by_country, films.FILM_RATING_MIX_BY_COUNTRY_SQL),
    ("rental_customer_as_of", customers.rental_customer_as_of, customers.RENTAL_CUSTOMER_AS_OF_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_operations_report_matches_sql(spark, sf001, name, query, sql):
    assert_same_rows(query(spark, sf001), duck(sf001, sql))


def test_a_month_is_complete_once_its_last_first_delivery_is_in(spark):
    rows = [
        dict(rental_id=1, rental_date=D("2024-01-31 23:00"), last_update=D("2024-01-31 23:00")),
        dict(rental_id=1, rental_date=D("2024-01-31 23:00"), last_update=D("2024-03-01 09:00")),
        dict(rental_id=2, rental_date=D("2024-01-05 10:00"), last_update=D("2025-01-01 00:00")),
        dict(rental_id=3, rental_date=D("2024-01-05 10:00"), last_update=D("2023-12-31 23:59")),
    ]
    got = operations.build_rental_month_completeness(frame(spark, "rental", rows)).collect()
    assert [(r.months_later, r.new_rentals, r.known_rentals) for r in sorted(got, key=lambda r: r.months_later)] == [
        (-1, 1, 1), (0, 1, 2), (12, 1, 3),
    ]


def test_only_a_return_after_the_next_checkout_is_a_custody_conflict(spark):
    rows = [
        dict(rental_id=1, inventory_id=1, rental_date=D("2024-01-01 10:00"), return_date=D("2024-01-02 10:00")),
        dict(rental_id=2, inventory_id=1, rental_date=D("2024-01-02 10:00"), return_date=D("2024-01-04 10:00")),
        dict(rental_id=3, inventory_id=1, rental_date=D("2024-01-03 10:00"), return_date=None),
        dict(rental_id=5, inventory_id=1, rental_date=D("2024-01-03 10:00"), return_date=None),
        dict(rental_id=4, inventory_id=None, rental_date=D("2024-01-01 10:00"), return_date=None),
        dict(rental_id=6, inventory_id=None, rental_date=D("2024-01-02 10:00"), return_date=None),
    ]
    got = operations.build_copy_custody_conflicts(build_rental_current(frame(spark, "rental", rows))).collect()
    assert sorted((r.rental_id, r.next_rental_id) for r in got) == [(2, 3), (3, 5)]


def test_films_without_rentals_or_cost_and_stores_without_clerks_stay(spark):
    rc = build_rental_current(frame(spark, "rental", [dict(rental_id=1, inventory_id=1, rental_date=D("2024-01-07 09:30"))]))
    inventory = frame(spark, "inventory", [dict(inventory_id=i, film_id=f, store_id=7) for i, f in ((1, 1), (2, 2), (3, 9))])
    film = frame(spark, "film", [
        dict(film_id=1, title="A", rental_rate=2.0, replacement_cost=0.0),
        dict(film_id=2, title="A", rental_rate=2.0, replacement_cost=10.0),
        dict(film_id=3, title="B", rental_rate=2.0, replacement_cost=10.0),
    ])
    paid = {r.film_id: (r.copies, r.rentals, r.payback) for r in operations.build_film_copy_payback(rc, inventory, film).collect()}
    assert paid == {1: (1, 1, None), 2: (1, 0, 0.0)}
    idle = frame(spark, "staff", [dict(staff_id=1, store_id=7, active=False)])
    gaps = operations.build_store_staffing_gaps(rc, inventory, idle).collect()
    assert [tuple(r) for r in gaps] == [(7, 7, 9, 1, 0, None)]


def test_a_rental_gets_the_customer_record_of_its_time(spark):
    renter = frame(spark, "renter", [
        dict(customer_id=1, first_name="Ada", last_name=n, address_id=a, last_update=D(t))
        for n, a, t in (("Old", 1, "2024-01-01 00:00"), ("New", 2, "2024-02-01 00:00"), ("New", 2, "2024-02-01 00:00"))
    ])
    times = ["2023-12-31 23:59", "2024-01-01 00:00", "2024-01-31 23:59", "2024-02-01 00:00"]
    rows = [dict(rental_id=i, customer_id=1, rental_date=D(t)) for i, t in enumerate(times)]
    rows += [dict(rental_id=8, customer_id=None, rental_date=D(times[3])), dict(rental_id=9, customer_id=5, rental_date=D(times[3]))]
    got = customers.build_rental_customer_as_of(build_rental_current(frame(spark, "rental", rows)), renter)
    assert {r.rental_id: r.name for r in got.collect()} == {0: None, 1: "Ada Old", 2: "Ada Old", 3: "Ada New", 8: None, 9: None}
    assert got.count() == 6


def test_copies_move_to_where_a_film_is_rented(spark):
    # Film 1: stores 1, 2 and 3 hold 4, 2 and 1 copies and have 0, 1 and 2 rentals; film 2 was never rented.
    stores = [1, 1, 1, 1, 2, 2, 3]
    copies = [dict(inventory_id=i, film_id=1, store_id=s) for i, s in enumerate(stores)]
    copies += [dict(inventory_id=10 + i, film_id=2, store_id=i) for i in range(3)]
    rentals = [dict(rental_id=i, inventory_id=c, rental_date=D("2024-01-01")) for i, c in enumerate((4, 6, 6, None, 99))]
    rc, inventory = build_rental_current(frame(spark, "rental", rentals)), frame(spark, "inventory", copies)
    targets = {r.store_id: r.target for r in operations.copy_targets(rc, inventory).collect()}
    assert targets == {1: 0, 2: 2, 3: 5}
    assert [tuple(r) for r in operations.build_film_copy_transfers(rc, inventory).collect()] == [(1, 1, 3, 4)]


def test_every_store_ends_with_its_target(spark, sf001):
    src = parquet_sources(spark, sf001)
    rc = build_rental_current(src["rental"], ["inventory_id"])
    change = {(r.film_id, r.store_id): r.target - r.copies for r in operations.copy_targets(rc, src["inventory"]).collect()}
    moves = operations.build_film_copy_transfers(rc, src["inventory"]).collect()
    assert moves and all(m.copies > 0 for m in moves)
    for m in moves:
        change[m.film_id, m.from_store_id] += m.copies
        change[m.film_id, m.to_store_id] -= m.copies
    assert not any(change.values())
    assert not {(m.film_id, m.from_store_id) for m in moves} & {(m.film_id, m.to_store_id) for m in moves}
