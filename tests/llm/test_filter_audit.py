"""All texts here are made up for the tests."""

from pyspark.sql import functions as F

from reelhouse.llm import filter_audit
from tests.oracle import assert_same_rows, duck

PROSE = " ".join(f"word{i}" for i in range(120))


def test_every_order_matches_sql(spark, sf001):
    found = filter_audit.document_filter_audit(spark, sf001)
    assert_same_rows(found, duck(sf001, filter_audit.DOCUMENT_FILTER_AUDIT_SQL))


def test_odd_rows_match_sql(spark, tmp_path):
    texts = [None, "", PROSE, PROSE, PROSE + " $", "LOUD WORDS " * 80, "a b c", "É x", PROSE, "same " * 200]
    docs = [(i, t, ("en", None, "")[i % 3], "extra") for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, row string").coalesce(1).write.parquet(f"{tmp_path}/d")
    marks = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 8)] + [(99, 1, 1)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").coalesce(1).write.parquet(f"{tmp_path}/l")
    views = f"WITH documents AS (FROM read_parquet('{tmp_path}/d/*.parquet')), labels AS (FROM read_parquet('{tmp_path}/l/*.parquet')), "
    sql = filter_audit.DOCUMENT_FILTER_AUDIT_SQL.strip().removeprefix("WITH ")
    found = filter_audit.filter_interactions(spark.read.parquet(f"{tmp_path}/d"), spark.read.parquet(f"{tmp_path}/l"))
    assert_same_rows(found, duck(str(tmp_path), views + sql))


def test_repeated_rows_missing_ids_and_own_filters(spark):
    docs = spark.createDataFrame(
        [(1, "x", "p"), (1, "x", "p"), (2, "x", "p"), (None, "x", "p"), (3, "y", "p")], "doc_id long, text string, lang string"
    )
    labels = spark.createDataFrame([(2, 0, 1), (2, 1, None)], "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(docs, labels, {"Y": F.col("text") == "y"}, repeats="Z")
    rows = {(r.filter_order, r.step): tuple(r)[3:] for r in found.collect()}
    assert rows == {
        ("YZ", 1): (4, 1, 0, 1, 0, 0, 2), ("YZ", 2): (3, 1, 0, 1, 1, 1, 2),
        ("ZY", 1): (4, 1, 0, 1, 1, 1, 2), ("ZY", 2): (3, 1, 0, 1, 0, 0, 2),
    }
    assert filter_audit.filter_interactions(docs.limit(0), labels).count() == 0
