"""Small hand-made source tables with the awkward cases the builders must keep.

All names, emails and addresses here are made up for the tests.
"""

from datetime import datetime

from reelhouse.sources.declared import declared_schema
from reelhouse.sources.tables import FrameSources

T0 = datetime(2020, 1, 1)


def ts(text):
    return datetime.fromisoformat(text) if text else None


def _rows(table, rows):
    """Fill undeclared-but-required columns with neutral values."""
    names = [f.name for f in declared_schema(table).fields]
    out = []
    for r in rows:
        d = {n: None for n in names}
        d.update(r)
        if "last_update" in d and d["last_update"] is None:
            d["last_update"] = T0
        out.append(tuple(d[n] for n in names))
    return out


def frame(spark, table, rows):
    return spark.createDataFrame(_rows(table, rows), declared_schema(table))


def edge_sources(spark, rental_rows=None, store_rows=None):
    customer = [
        dict(customer_id=1, first_name="Ada", last_name="Lee", email="a@x"),
        dict(customer_id=1, first_name="Ada", last_name="Lee", email="a@x"),
        dict(customer_id=2, first_name="Bo", last_name=None, email="b@x"),
        dict(customer_id=3, first_name="Cy", last_name="Ng", email="c@x"),
        dict(customer_id=3, first_name="Cy", last_name="Ng", email=None),
    ]
    staff = [
        dict(staff_id=1, first_name="Sam", last_name="Roe", email="s1@x"),
        dict(staff_id=2, first_name="Sam", last_name="Roe", email="s2@x"),
        dict(staff_id=3, first_name="Kit", last_name="Poe", email="s3@x"),
        dict(staff_id=4, first_name="Max", last_name="Fox", email="s4@x"),
        dict(staff_id=5, first_name="Lou", last_name=None, email="s5@x"),
    ]
    store = store_rows or [
        dict(store_id=10, manager_staff_id=1, address_id=100),
        dict(store_id=20, manager_staff_id=2, address_id=100),
        dict(store_id=30, manager_staff_id=3, address_id=100),
        dict(store_id=50, manager_staff_id=5, address_id=100),
        dict(store_id=60, manager_staff_id=3, address_id=999),
    ]
    address = [dict(address_id=100, address="1 Main St", district="North", city_id=7)]
    city = [dict(city_id=7, city="Avon", country_id=9)]
    country = [dict(country_id=9, country="Utopia")]
    film = [
        dict(film_id=1, title="Alpha", release_year=2006, language_id=1, rental_duration=3, length=90, rating="PG",
             rental_rate=2.99),
        dict(film_id=2, title="Beta", release_year=2006, language_id=99, rental_duration=5, length=120, rating="R",
             rental_rate=0.99),
    ]
    language = [dict(language_id=1, name="English")]
    inventory = [dict(inventory_id=11, film_id=1, store_id=10), dict(inventory_id=12, film_id=1, store_id=10),
                 dict(inventory_id=21, film_id=2, store_id=20)]
    rental = rental_rows or [
        dict(rental_id=1, rental_date=ts("2005-03-31 00:00:00"), inventory_id=11, customer_id=1, staff_id=3),
        dict(rental_id=2, rental_date=ts("2005-03-31 23:59:59"), inventory_id=12, customer_id=1, staff_id=3),
        dict(rental_id=3, rental_date=ts("2005-04-01 09:00:00"), inventory_id=11, customer_id=1, staff_id=1),
        dict(rental_id=4, rental_date=ts("2005-04-01 09:00:00"), inventory_id=11, customer_id=1, staff_id=4),
        dict(rental_id=5, rental_date=ts("2004-02-29 12:00:00"), inventory_id=21, customer_id=1, staff_id=3),
        dict(rental_id=6, rental_date=ts("2005-04-01 09:00:00"), inventory_id=11, customer_id=404, staff_id=3),
        dict(rental_id=7, rental_date=ts("2005-04-01 09:00:00"), inventory_id=11, customer_id=None, staff_id=3),
        dict(rental_id=None, rental_date=ts("2005-04-01 09:00:00"), inventory_id=11, customer_id=2, staff_id=3),
        dict(rental_id=9, rental_date=ts("2005-04-01 09:00:00"), inventory_id=11, customer_id=3, staff_id=5),
    ]
    return FrameSources(
        spark,
        {
            "renter": frame(spark, "renter", customer),
            "staff": frame(spark, "staff", staff),
            "store": frame(spark, "store", store),
            "address": frame(spark, "address", address),
            "city": frame(spark, "city", city),
            "country": frame(spark, "country", country),
            "film": frame(spark, "film", film),
            "film_language": frame(spark, "film_language", language),
            "inventory": frame(spark, "inventory", inventory),
            "rental": frame(spark, "rental", rental),
        },
    )
