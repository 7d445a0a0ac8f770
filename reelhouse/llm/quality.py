"""Document quality by regularised quadratic discriminant analysis.

Each text is reduced to a few transformed statistics. Each class (0 and 1) is
a normal distribution over them whose covariance is shrunk towards the pooled
one and towards its own diagonal. A text's score is the logistic of the
difference of the two log densities, with the Mahalanobis distances taken
through Cholesky factors that are computed once, when the model is fitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bound on the labelled rows that a model is fitted on.
MAX_TRAINING_ROWS = 20_000

STATISTICS = ("words", "word_length", "distinct_words", "upper_case", "digits", "marks", "symbols")


def _byte_classes() -> np.ndarray:
    """Which of the counted classes each byte value belongs to: letters (non-ASCII
    bytes count as letters), upper case, digits, marks of prose, other symbols."""
    table = np.zeros((256, 5))
    for b in range(256):
        c = chr(b)
        table[b, 0] = b > 127 or c.isalpha()
        table[b, 1] = b < 128 and c.isupper()
        table[b, 2] = b < 128 and c.isdigit()
        table[b, 3] = c in ".,;:'\"?()-"
        table[b, 4] = b in range(33, 127) and not c.isalnum() and not table[b, 3]
    return table


BYTE_CLASSES = _byte_classes()

#: Counts of a stretch of ordinary prose.
PROSE = {"words": 20, "letters": 100, "upper": 3, "marks": 4}


def text_statistics(text: str | None) -> np.ndarray:
    """The transformed statistics of a whole text; NULL counts as empty.

    Counts and lengths enter as logarithms and shares as square roots, which
    brings their distributions closer to normal ones. Every share is taken as
    if ``PROSE`` came before the text, so that a few words of clean text do not
    look odd by chance.
    """
    raw = (text or "").encode("utf-8", "replace")
    letters, upper, digits, marks, symbols = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ BYTE_CLASSES
    words = raw.split()
    shown = letters + digits + marks + symbols + PROSE["letters"]
    return np.array(
        [
            np.log1p(len(words)),
            np.log(shown / (len(words) + PROSE["words"])),
            np.log((len(set(words)) + PROSE["words"]) / (len(words) + PROSE["words"])),
            np.sqrt((upper + PROSE["upper"]) / (letters + PROSE["letters"])),
            np.sqrt(digits / shown),
            np.sqrt((marks + PROSE["marks"]) / shown),
            np.sqrt(symbols / shown),
        ]
    )


def statistics(text: str) -> Column:
    """The statistics of a text column as an array."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts])

    return of(F.col(text))


@dataclass(frozen=True)
class QualityModel:
    """Per class: mean, inverse Cholesky factor of the covariance, and log prior less half its log determinant."""

    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Chance of class 1 for rows of statistics."""
        density = [o - 0.5 * np.square((x - m) @ w.T).sum(axis=1) for m, w, o in zip(self.means, self.whiteners, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_quality(moments: dict[int, tuple[int, np.ndarray, np.ndarray]], pooled: float = 0.1, diagonal: float = 0.1):
    """A model from each class's (rows, sum of statistics, sum of their outer products).

    ``pooled`` is the weight of the pooled covariance in each class's, and
    ``diagonal`` that of the diagonal. A class without rows takes the other's
    distribution, so that only the priors tell them apart.
    """
    size = len(STATISTICS)
    spare = next(iter(moments.values()), (0, np.zeros(size), np.zeros((size, size))))
    counts = np.array([moments[c][0] if c in moments else 0 for c in (0, 1)])
    known = [moments.get(c, spare) for c in (0, 1)]
    means = np.stack([s / max(1, n) for n, s, _ in known])
    spreads = [ss / max(1, n) - np.outer(m, m) for (n, _, ss), m in zip(known, means)]
    together = sum((n + 1) * s for n, s in zip(counts, spreads)) / (counts.sum() + 2)
    whiteners, offsets = [], []
    for n, spread in zip(counts, spreads):
        spread = (1 - pooled) * spread + pooled * together
        spread = (1 - diagonal) * spread + diagonal * np.diag(np.diag(spread)) + 1e-4 * np.eye(size)
        factor = np.linalg.cholesky(spread)
        whiteners.append(np.linalg.inv(factor))
        offsets.append(np.log((n + 1) / (counts.sum() + 2)) - np.log(np.diag(factor)).sum())
    return QualityModel(means, np.stack(whiteners), np.array(offsets))


def train_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit on the documents that ``labels`` (id, ``quality``) marks 0 or 1.

    About ``max_rows`` labelled rows are used at most, chosen by a hash of
    their id; the class sums are taken on the executors. Other labels and
    documents without one play no part.
    """
    marked = labels.where("quality IN (0, 1)").select(F.col(id_col).alias("id"), F.col("quality").cast("int").alias("label"))
    total = marked.count()
    share = min(1.0, max_rows / max(1, total))
    in_sample = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)))
    # The sample of labels is bounded by max_rows, so only texts that have a label are measured.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(marked.where(in_sample)), "id")
    rows = rows.select("label", statistics("text").alias("x"))
    size = range(len(STATISTICS))
    sums = [F.sum(F.col("x")[i]) for i in size]
    products = [F.sum(F.col("x")[i] * F.col("x")[j]) for i in size for j in size]
    found = rows.groupBy("label").agg(F.count("*"), *sums, *products).collect()  # two rows at most
    n = len(STATISTICS)
    return fit_quality({r[0]: (r[1], np.array(r[2 : n + 2]), np.array(r[n + 2 :]).reshape(n, n)) for r in found})


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Chance (0 to 1) that a text column's texts are of quality 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.stack([text_statistics(t) for t in texts]) if len(texts) else np.zeros((0, len(STATISTICS)))
            yield pd.Series(model.scores(x))

    return score(F.col(text))


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, that a model fitted on ``labels`` holds for quality 1."""
    return docs.where(quality_score(train_quality(docs, labels, id_col, text_col), text_col) >= 0.5)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a third of them, by a checksum of the id. False for a NULL id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document by a model that has not seen the held-out third's labels."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = train_quality(docs.where(~held_out()), labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
