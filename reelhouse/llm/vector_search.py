"""Exact top-k search by inner product, term at a time.

Vectors are cut into blocks. A task holds one block of candidates as postings, one list of
weights for each dimension (term), and one block of queries as sparse rows. For each term
it scatters the queries' weights times the postings into dense arrays of scores, then
selects each query's best by partition. The blocks' winners are merged in a last step.
Every query meets every candidate, and no task holds more than two blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.words import stored

CANDIDATES_PER_BLOCK = 1 << 15
QUERIES_PER_BLOCK = 4096

#: Candidates and queries whose scores are worked out together, so that they stay in the processor's cache.
CANDIDATES_AT_ONCE = 1024
QUERIES_AT_ONCE = 64


def exact_type(queries: np.ndarray, candidates: np.ndarray) -> type:
    """The fastest type in which inner products of these integer rows come out exactly."""
    most = float(np.abs(queries).max()) * float(np.abs(candidates).max()) * queries.shape[1]
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def scores(queries: np.ndarray, postings: np.ndarray) -> np.ndarray:
    """Inner products of query rows with candidates given as one row of weights for each term."""
    out = np.zeros((len(queries), postings.shape[1]), postings.dtype)
    part = np.empty_like(out)
    for asked, weights in zip(queries.T, postings):
        with_term = np.flatnonzero(asked)
        if 2 * len(with_term) < len(asked):
            out[with_term] += asked[with_term, None] * weights
        else:
            np.multiply(asked[:, None], weights, out=part)
            out += part
    return out


def best_of_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """(row, query_id, vec_id, score) of each query row's k best candidates with another id; ties go to the smaller id."""
    candidates = candidates.sort_values("id")
    parts = [
        best_of_part(queries, candidates.iloc[i : i + CANDIDATES_AT_ONCE], k)
        for i in range(0, max(1, len(candidates)), CANDIDATES_AT_ONCE)
    ]
    found = pd.concat(parts).sort_values(["row", "score", "vec_id"], ascending=[True, False, True], kind="stable")
    found = found.groupby("row").head(k)
    return found.merge(queries[["row", "id"]].rename(columns={"id": "query_id"}), on="row")[["row", "query_id", "vec_id", "score"]]


def best_of_part(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """(row, vec_id, score) of each query row's k best of some candidates, which are in order of their ids."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 3]
    if len(queries) and len(candidates):
        ids, asked, named = candidates["id"].to_numpy(), queries["id"].to_numpy(), queries["row"].to_numpy()
        left, right = np.stack(queries["vector"]), np.stack(candidates["vector"])
        kind = exact_type(left, right)
        left, postings = left.astype(kind), np.ascontiguousarray(right.T, kind)
        cut = max(0, len(ids) - k - 1)  # one more, as the query itself may be among the best
        for start in range(0, len(left), QUERIES_AT_ONCE):
            rows = scores(left[start : start + QUERIES_AT_ONCE], postings)
            # All scores from the lowest that can count are sorted, so ties stay whole.
            floor = np.partition(rows, cut, axis=1)[:, cut]
            some = slice(start, start + QUERIES_AT_ONCE)
            for name, query, row, least in zip(named[some], asked[some], rows, floor):
                at = np.flatnonzero(row >= least)
                at = at[ids[at] != query] if np.count_nonzero(ids == query) <= 1 else np.flatnonzero(ids != query)
                at = at[np.argsort(-row[at], kind="stable")][:k]
                found.append((np.full(len(at), name), ids[at], row[at].astype(np.int64)))
    return pd.DataFrame(dict(zip(("row", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def top_k(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest inner product for each query.

    Components are rounded down to whole multiples of 1 / ``scale``, and the score is the inner
    product of those whole numbers. All vectors are candidates, but for those with the query's own id;
    ``is_query`` (a condition on ``vectors``) marks the queries. Vectors without an id, NULL or empty vectors,
    and vectors with a NULL, infinite or NaN component take no part. Only vectors of one length have an inner
    product, so others never meet. Repeated rows are candidates one by one, and a repeated query is answered for each of its rows.
    """
    component = F.col(vector_col)
    whole = F.transform(component, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    usable = F.forall(component, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = vectors.where(F.col(id_col).isNotNull() & usable & (F.size(component) > 0))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), whole.alias("vector"))
    rows = rows.select(F.monotonically_increasing_id().alias("row"), F.size("vector").alias("length"), "*")
    rows = stored(rows, "vectors")
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    across, down = 1 + count // CANDIDATES_PER_BLOCK, 1 + asking // QUERIES_PER_BLOCK

    def dealt(part: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        """Rows in a random block of their own kind, once for every block of the other kind."""
        block = F.pmod(F.xxhash64(F.lit(own), "row"), F.lit(blocks))
        every = F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<long>")
        return part.select("row", "id", "vector", "length", block.alias(own), F.explode(every).alias(other))

    queries = dealt(rows.where("asks"), "query_block", down, "candidate_block", across)
    candidates = dealt(rows, "candidate_block", across, "query_block", down)
    cells = ["length", "query_block", "candidate_block"]
    best = queries.groupBy(cells).cogroup(candidates.groupBy(cells)).applyInPandas(
        lambda left, right: best_of_block(left, right, k), "row long, query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
