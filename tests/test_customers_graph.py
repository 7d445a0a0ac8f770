from collections import defaultdict
from datetime import datetime

import numpy as np

from reelhouse.plans import customers, films
from reelhouse.plans.current import RENTAL_CURRENT_SQL, RENTER_CURRENT_SQL
from reelhouse.sinks.stored import StoredTable
from reelhouse.sources.tables import parquet_sources
from tests.fixtures import frame
from tests.oracle import assert_same_rows, duck
from tests.test_refresh import fresh_warehouse


def test_email_duplicates_match_sql(spark, sf001):
    assert_same_rows(customers.customer_email_duplicates(spark, sf001), duck(sf001, customers.CUSTOMER_EMAIL_DUPLICATES_SQL))


def test_email_key_ignores_case_blanks_and_unicode_form(spark):
    from pyspark.sql import functions as F

    from reelhouse.functions import email_key

    # Made-up addresses for the test: composed and decomposed forms of one name.
    df = spark.createDataFrame([("\u00a0 Zoë@Example.com\u2003",), ("zoë@example.com",), ("",), (None,)], "e string")
    keys = [r[0] for r in df.select(email_key(F.col("e"))).collect()]
    assert keys[0] == keys[1] == "zoë@example.com"
    assert keys[2] is None and keys[3] is None


def test_households_match_union_find(spark, sf001):
    rows = duck(sf001, f"""
        SELECT customer_id, address_id,
               lower(nfc_normalize(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))) AS k
        FROM ({RENTER_CURRENT_SQL}) c""").rows
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by = {}
    for cid, addr, key in rows:
        find(cid)
        for tag, value in (("a", addr), ("e", key)):
            if value is None or value == "":
                continue
            other = first_by.setdefault((tag, value), cid)
            ra, rb = find(cid), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for cid, _, _ in rows:
        groups[find(cid)].append(cid)
    expected = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                expected[m] = (min(members), len(members))
    got = {r.customer_id: (r.household_id, r.household_size) for r in customers.household_components(spark, sf001).collect()}
    assert got == expected


def test_history_matches_sql_in_one_and_several_runs(spark, sf001, tmp_path):
    expected = duck(sf001, customers.DIM_CUSTOMER_HISTORY_SQL)
    assert_same_rows(customers.dim_customer_history(spark, sf001), expected)
    renter = parquet_sources(spark, sf001)["renter"]
    cuts = sorted(r[0] for r in renter.select("last_update").distinct().collect())
    store = StoredTable(fresh_warehouse(spark, tmp_path), "hist", customers.merge_customer_history)
    for cut in (cuts[len(cuts) // 3], cuts[2 * len(cuts) // 3], cuts[-1]):
        store.catch_up(renter.where(renter.last_update <= cut))
    got = store.catch_up(renter)
    assert_same_rows(got.select(*customers.HISTORY_COLUMNS), expected)


def test_merge_matches_latest_values_in_several_runs(spark, sf001, tmp_path):
    expected = duck(sf001, customers.DIM_CUSTOMER_MERGE_SQL)
    assert_same_rows(customers.dim_customer_merge(spark, sf001), expected)
    renter = parquet_sources(spark, sf001)["renter"]
    cuts = sorted(r[0] for r in renter.select("last_update").distinct().collect())
    store = StoredTable(fresh_warehouse(spark, tmp_path), "dim", customers.upsert_customers)
    for cut in (cuts[len(cuts) // 2], cuts[-1], cuts[-1]):
        got = store.catch_up(renter.where(renter.last_update <= cut))
    assert_same_rows(got, expected)


def test_co_rental_pairs_match_sql(spark, sf001):
    assert_same_rows(films.film_co_rental_pairs(spark, sf001), duck(sf001, films.FILM_CO_RENTAL_PAIRS_SQL))


def test_co_rental_pairs_of_odd_baskets(spark):
    copies = [(1, 10, 1), (2, 20, 1), (3, 20, 1), (4, 30, 2), (5, 30, None), (6, None, 1), (7, 40, None)]
    inventory = frame(spark, "inventory", [dict(inventory_id=i, film_id=f, store_id=s) for i, f, s in copies])
    first, second = datetime(2024, 3, 1, 9), datetime(2024, 3, 2, 9)
    rented = [(1, first, c) for c in (1, 2, 3, 3, 4, 6)] + [(1, second, c) for c in (1, 2, 5, 7)]
    rented += [(customer, day, c) for customer, day in ((None, first), (2, None)) for c in (1, 2)]  # no such baskets
    rented += [(3, first, 1), (3, first, 5), (3, first, 99), (3, first, None)]  # one film of a known store
    rc = spark.createDataFrame(rented, "customer_id bigint, rental_date timestamp_ntz, inventory_id bigint")
    for least in (1, 2):
        assert [tuple(r) for r in films.co_rental_pairs(rc, inventory, least).collect()] == [(10, 20, 2)]
    assert films.co_rental_pairs(rc, inventory, min_baskets=3).collect() == []
    assert films.co_rental_pairs(rc.where("false"), inventory).collect() == []


def test_co_rental_pairs_join_rentals_to_copies_only(spark, sf0001):
    plan = films.film_co_rental_pairs(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and plan.count("Relation [") == 2


def test_pagerank_matches_dense_power_iteration(spark, sf0001):
    edges = duck(sf0001, f"""
        WITH rc AS ({RENTAL_CURRENT_SQL}),
          b AS (SELECT DISTINCT rc.customer_id, i.store_id, CAST(rc.rental_date AS DATE) AS d, i.film_id
                FROM rc JOIN inventory i ON rc.inventory_id = i.inventory_id WHERE rc.customer_id IS NOT NULL)
        SELECT x.film_id AS a, y.film_id AS b, count(*) AS n FROM b x JOIN b y
          ON x.customer_id = y.customer_id AND x.store_id = y.store_id AND x.d = y.d AND x.film_id < y.film_id
        GROUP BY 1, 2""").rows
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, c in edges:
        w[index[a], index[b]] = w[index[b], index[a]] = c
    m = w / w.sum(axis=0)
    score = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(5000):
        score = 0.15 / len(nodes) + 0.85 * m @ score
    got = dict(tuple(r) for r in films.film_co_rental_pagerank(spark, sf0001).collect())
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[n] - score[index[n]]) for n in nodes) < 1e-9


def test_history_in_many_runs_compacts_and_matches_sql(spark, sf0001, tmp_path):
    expected = duck(sf0001, customers.DIM_CUSTOMER_HISTORY_SQL)
    renter = parquet_sources(spark, sf0001)["renter"]
    cuts = sorted(r[0] for r in renter.select("last_update").distinct().collect())
    store = StoredTable(fresh_warehouse(spark, tmp_path), "hist", customers.merge_customer_history)
    steps = 10
    for i in range(1, steps + 1):
        got = store.catch_up(renter.where(renter.last_update <= cuts[len(cuts) * i // steps - 1]))
    assert_same_rows(got.select(*customers.HISTORY_COLUMNS), expected)
    assert_same_rows(customers.merge_customer_history(None, renter), expected)


def test_households_match_sql(spark, sf001):
    assert_same_rows(customers.household_components(spark, sf001), duck(sf001, customers.HOUSEHOLD_COMPONENTS_SQL))
