"""How document filters interact, whatever the order in which they run.

Each filter has a table of the documents that fail it. What a run of filters leaves is
the documents without their failing ones (left-anti joins), and what the next filter removes is its own
failing documents (a left-semi join) that are still there. Both depend only on which filters
came before, not on their order, so the joins run once for each set of filters. All orders are then read
from these counts.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.words import WORD, stored

MEASURES = ("docs", "good", "toxic")


def text_filters(text: str = "text") -> dict[str, Column]:
    """The conditions under which a text fails: A too short, B repetitive, C mostly capitals, D holds markup signs."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(whole, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(whole, "[^A-Z]+", "")) > 10 * F.length(whole),
        "D": whole.rlike("[#$%&*|]"),
    }


def failing_ids(docs: DataFrame, names: list[str], repeats: str) -> dict[str, DataFrame]:
    """For each filter the ``row`` of every document that fails it.

    ``docs`` has ``row``, ``id``, ``digest`` (of the text) and ``fails`` (names of filters). The filter ``repeats``
    is failed by documents whose text a smaller id has too.
    """
    first = docs.groupBy("digest").agg(F.min("id").alias("id"))
    # Id and digest together spread the copies of one text over all tasks.
    again = docs.where("id IS NOT NULL").join(first, ["digest", "id"], "left_anti")
    return {
        name: stored((again if name == repeats else docs.where(F.array_contains("fails", name))).select("row"), f"failing-{name}")
        for name in names
    }


def remaining(rows: DataFrame, failing: list[DataFrame], sets: list[int]) -> DataFrame:
    """For each set of filters (a bit mask, in column ``before``) the rows that none of its filters removes."""
    # Rows are dealt before they are repeated, so that the joins need no shuffle of the repeated ones.
    left = rows.repartition("row").withColumn("before", F.explode(F.array(*map(F.lit, sets))))
    for bit, ids in enumerate(failing):
        ids = ids.withColumnRenamed("row", "gone")
        left = left.join(ids, (left.row == ids.gone) & (left.before.bitwiseAND(F.lit(1 << bit)) != 0), "left_anti")
    return left


def filter_interactions(
    docs: DataFrame,
    labels: DataFrame,
    filters: dict[str, Column] | None = None,
    repeats: str = "E",
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "lang",
) -> DataFrame:
    """What every filter does at every step of every order, for each value of ``part_col`` (NULL: an empty string).

    ``filters`` has, by one-letter name, the conditions on ``docs`` under which a document fails; the default is
    ``text_filters``. One more filter, ``repeats``, is failed by copies: documents whose text a smaller id has too.
    NULL texts count as empty ones. Repeated rows count one by one and are no copies of each other; a document
    without an id is no copy. ``labels`` (id, ``quality``, ``toxic``) may repeat an id: one mark of 1 is enough.
    The number of orders is the factorial of the number of filters, which should be small.

    Columns: ``part``, ``filter_order``, ``step`` (from 1) and the documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing this filter, but removed before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (removed here, with that label), ``shapley`` (removed by this filter, summed over all orders).
    """
    filters = text_filters(text_col) if filters is None else filters
    names = sorted([*filters, repeats])
    fails = F.array_compact(F.array(*(F.when(condition, name) for name, condition in filters.items())))
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.coalesce(F.col(part_col), F.lit("")).alias("part"),
            F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest"),
            fails.alias("fails"),
        ),
        "filtered",
    )
    tables = failing_ids(rows, names, repeats)
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    marked = stored(rows.select("row", "id", "part").join(marks, "id", "left").select("row", "part", "good", "toxic"), "marked")

    every = list(range(1 << len(names)))
    found = [remaining(marked, list(tables.values()), every).withColumn("filter", F.lit(""))]
    for bit, name in enumerate(names):
        own = marked.join(tables[name], "row", "left_semi")
        without = [s for s in every if not s >> bit & 1]
        found.append(remaining(own, list(tables.values()), without).withColumn("filter", F.lit(name)))
    counts = None
    for part in found:
        part = part.groupBy("part", "filter", "before").agg(
            F.count("*").alias("docs"), *(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES[1:])
        )
        counts = part if counts is None else counts.unionByName(part)
    return all_orders(stored(counts, "filter-counts"), rows.select("part").distinct(), names)


def all_orders(counts: DataFrame, parts: DataFrame, names: list[str]) -> DataFrame:
    """Read every step of every order from the counts by part, filter (empty: documents left) and set of filters before it."""
    bits, full = {name: 1 << i for i, name in enumerate(names)}, (1 << len(names)) - 1
    steps = [
        {"filter_order": "".join(order), "step": i + 1, "filter": name, "before": sum(bits[n] for n in order[:i])}
        for order in permutations(names)
        for i, name in enumerate(order)
    ]
    shape = "array<struct<filter_order: string, step: int, filter: string, before: int>>"
    grid = parts.select("part", F.inline(F.from_json(F.lit(json.dumps(steps)), shape)))
    bit = F.element_at(F.create_map(*(F.lit(x) for item in bits.items() for x in item)), F.col("filter"))
    grid = grid.withColumn("after", F.col("before").bitwiseOR(bit))

    left = counts.where("filter = ''").select("part", F.col("before").alias("after"), F.col("docs").alias("kept"))
    removed = counts.where("filter <> ''")
    # A set of filters stands in front of a filter in as many orders as its members and the others can be arranged.
    size = F.bit_count("before")
    ways = F.element_at(F.array(*(F.lit(factorial(k) * factorial(len(names) - 1 - k)) for k in range(len(names)))), size + 1)
    others = F.bit_count("before") == len(names) - 1
    totals = removed.groupBy("part", "filter").agg(
        F.sum(F.when(F.col("before") == 0, F.col("docs"))).alias("fails"),
        F.sum(F.when(others, F.col("docs"))).alias("unique_fails"),
        F.sum(F.col("docs") * ways).alias("shapley"),
    )
    joined = grid.join(left, ["part", "after"], "left").join(removed, ["part", "filter", "before"], "left")
    joined = joined.join(totals, ["part", "filter"], "left")

    def number(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0)).cast("long")

    return joined.select(
        "part",
        "filter_order",
        "step",
        number("kept").alias("kept"),
        number("docs").alias("removed"),
        (number("fails") - number("docs")).alias("redundant"),
        number("unique_fails").alias("unique_fails"),
        number("good").alias("good_lost"),
        number("toxic").alias("toxic_lost"),
        number("shapley").alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How five filters interact on all documents of each language, in all 120 orders."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return filter_interactions(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


DOCUMENT_FILTER_AUDIT_SQL = r"""
WITH whole AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents
), split AS (
  SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words, min(doc_id) OVER (PARTITION BY text) AS first_id FROM whole
), failing AS (
  SELECT part, count(*) AS docs, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic,
    (len(words) < 100)::INT + 2 * (100 * len(list_distinct(words)) < 80 * len(words))::INT
    + 4 * (100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text))::INT
    + 8 * regexp_matches(text, '[#$%&*|]')::INT + 16 * coalesce(doc_id > first_id, false)::INT AS mask
  FROM split LEFT JOIN labels USING (doc_id) GROUP BY part, mask
), letters(name, bit) AS (VALUES ('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16)
), orders AS (
  SELECT a.name || b.name || c.name || d.name || e.name AS filter_order, [a.bit, b.bit, c.bit, d.bit, e.bit] AS bits
  FROM letters a, letters b, letters c, letters d, letters e WHERE a.bit | b.bit | c.bit | d.bit | e.bit = 31
), steps AS (
  SELECT filter_order, step::INT AS step, bits[step] AS own, coalesce(list_sum(bits[1:step - 1]), 0)::INT AS earlier
  FROM orders, range(1, 6) r(step)
), counted AS (
  SELECT part, filter_order, step, own,
    coalesce(sum(docs) FILTER (mask & (earlier | own) = 0), 0)::BIGINT AS kept,
    coalesce(sum(docs) FILTER (mask & own > 0 AND mask & earlier = 0), 0)::BIGINT AS removed,
    coalesce(sum(docs) FILTER (mask & own > 0 AND mask & earlier > 0), 0)::BIGINT AS redundant,
    coalesce(sum(docs) FILTER (mask = own), 0)::BIGINT AS unique_fails,
    coalesce(sum(good) FILTER (mask & own > 0 AND mask & earlier = 0), 0)::BIGINT AS good_lost,
    coalesce(sum(toxic) FILTER (mask & own > 0 AND mask & earlier = 0), 0)::BIGINT AS toxic_lost
  FROM failing, steps GROUP BY part, filter_order, step, own
)
SELECT * EXCLUDE (own), (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley FROM counted
"""
