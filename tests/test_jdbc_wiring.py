"""The JDBC readers and loader, checked for the options they hand to Spark.

No database is started: a stand-in session records the reader and writer
options and returns canned rows for the bounds query.
"""

from reelhouse.plans.reports import build_scan_query
from reelhouse.sinks import jdbc
from reelhouse.sources.tables import JdbcSources


class FakeFrame:
    def __init__(self, options, log):
        self.options = options
        self.log = log

    def first(self):
        return {"lo": 10, "hi": 990}

    def select(self, *cols):
        return self


class FakeReader:
    def __init__(self, log):
        self.opts = {}
        self.log = log

    def format(self, name):
        self.opts["format"] = name
        return self

    def option(self, key, value):
        self.opts[key] = value
        return self

    def load(self):
        self.log.append(dict(self.opts))
        return FakeFrame(dict(self.opts), self.log)


class FakeSession:
    def __init__(self):
        self.log = []

    @property
    def read(self):
        return FakeReader(self.log)


def test_sliced_read_uses_bounds_from_the_database():
    spark = FakeSession()
    # Made-up connection details for the test.
    src = JdbcSources(spark, "jdbc:test://db/rentals", {"user": "reader"}, schema="public", slices={"rental": 16})
    src.raw("rental")
    bounds, table = spark.log
    assert bounds["query"] == "SELECT MIN(rental_id) AS lo, MAX(rental_id) AS hi FROM public.rental"
    assert table["dbtable"] == "public.rental"
    assert (table["partitionColumn"], table["lowerBound"], table["upperBound"], table["numPartitions"]) == (
        "rental_id", "10", "991", "16"
    )
    assert table["preferTimestampNTZ"] == "true" and table["user"] == "reader"


def test_unsliced_tables_read_in_one_partition():
    spark = FakeSession()
    JdbcSources(spark, "jdbc:test://db/rentals").raw("country")
    (only,) = spark.log
    assert only["dbtable"] == "country" and "partitionColumn" not in only


def test_scan_query_is_evaluated_by_the_database():
    spark = FakeSession()
    build_scan_query(JdbcSources(spark, "jdbc:test://db/rentals", schema="public"))
    (only,) = spark.log
    sql = only["query"]
    assert "FROM public.rental WHERE rental_date >= TIMESTAMP '2024-01-01 00:00:00'" in sql
    assert "rental_date < TIMESTAMP '2025-01-01 00:00:00'" in sql


class FakeWriter:
    def __init__(self, log):
        self.opts = {}
        self.log = log

    def format(self, name):
        self.opts["format"] = name
        return self

    def mode(self, m):
        self.opts["mode"] = m
        return self

    def option(self, k, v):
        self.opts[k] = v
        return self

    def save(self):
        self.log.append(dict(self.opts))


class FakeTable:
    def __init__(self, log, spark):
        self.log = log
        self.sparkSession = spark

    @property
    def write(self):
        return FakeWriter(self.log)

    def coalesce(self, n):
        self.log.append({"coalesce": n})
        return self


def test_star_load_writes_fact_last_replacing_each_table(monkeypatch):
    writes = []
    spark = FakeSession()
    tables = {name: FakeTable(writes, spark) for name in reversed(jdbc.STAR_LOAD_ORDER)}
    monkeypatch.setattr(jdbc, "read_jdbc_count", lambda *a, **k: _Counts())
    jdbc.load_star_over_jdbc(tables, "jdbc:test://db/warehouse", batch_size=500)
    targets = [w["dbtable"] for w in writes]
    assert targets == [f"dssa.{t}" for t in jdbc.STAR_LOAD_ORDER] and targets[-1] == "dssa.fact_rental"
    assert all(w["mode"] == "overwrite" and w["truncate"] == "false" and w["batchsize"] == "500" for w in writes)


class _Counts:
    def unionByName(self, other):
        return self
