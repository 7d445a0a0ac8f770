"""Language identification by error-correcting output codes.

Each language has a codeword of bits. For each bit a binary classifier over character
n-grams tells the languages with a 1 from those with a 0. A text gets the language whose
codeword has the least total loss against the classifiers' answers, each weighted by how
well its classifier does on the training texts. If two codewords are about equally near, the answer is marked ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.words import mix

#: Bound on the training texts of one language.
MAX_TRAINING_ROWS = 4_000

#: Lengths of the character n-grams, and how many values their hashes take.
LENGTHS = (1, 2, 3, 4)
BUCKETS = 1 << 15

#: Difference of two codewords' chances below which an answer is ambiguous.
CLEAR = 0.2


def gram_counts(text: str) -> np.ndarray:
    """Number of n-grams of a whole text by hash; case is ignored and other characters than letters end a word."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    codes = np.where((codes >= 97) & (codes <= 122) | (codes >= 170), codes, np.uint64(32))
    codes = np.concatenate(([np.uint64(32)], codes, [np.uint64(32)]))
    counts = np.zeros(BUCKETS, np.int64)
    hashes = np.zeros(len(codes), np.uint64)
    for length in range(1, max(LENGTHS) + 1):
        hashes = hashes[: len(codes) - length + 1] * np.uint64(0x100000001B3) + codes[length - 1 :]
        if length in LENGTHS:
            counts += np.bincount((mix(hashes) >> np.uint64(64 - 15)).astype(np.int64), minlength=BUCKETS)
    return counts


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 for each language, any two of which differ in about half of the bits.

    For a few languages these are all ways to part them in two; for more, random
    ways, enough to keep the rows well apart.
    """
    if languages <= 6:
        ways = np.arange(1, 1 << max(1, languages - 1))
        bits = ways[None, :] >> np.arange(languages)[:, None] & 1
    else:
        length = 15 * int(np.ceil(np.log2(languages)))
        bits = np.random.default_rng(3).integers(0, 2, (languages, length))
        bits = bits[:, (bits.min(axis=0) == 0) & (bits.max(axis=0) == 1)]
    return np.where(bits == 1, 1.0, -1.0)


@dataclass(frozen=True)
class LanguageModel:
    """``codes`` has a codeword a language; ``weights`` has each n-gram's evidence for each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def answers(self, counts: np.ndarray) -> np.ndarray:
        """Each bit's evidence per n-gram, scaled so that a clear answer is about 1 either way."""
        seen = np.flatnonzero(counts)
        return np.clip(4 * (counts[seen] @ self.weights[seen]) / max(1, counts[seen].sum()), -3, 3)

    def identify(self, text: str) -> tuple[str, float, bool]:
        """The language, its chance against the others, and whether another one is about as near."""
        # Exponential loss of every bit against every codeword, weighted by trust.
        loss = np.exp(-self.codes * self.answers(gram_counts(text))) @ self.trust
        chance = np.exp(-8 * (loss - loss.min()))
        chance /= chance.sum()
        first = int(np.argmax(chance))
        rest = np.delete(chance, first)
        return self.languages[first], float(chance[first]), bool(len(rest) and chance[first] - rest.max() < CLEAR)


def fit_languages(counts: dict[str, np.ndarray]) -> LanguageModel:
    """A model from each language's n-gram counts."""
    languages = sorted(counts)
    codes = codewords(len(languages))
    shares = np.stack([(counts[x] + 0.5) / (counts[x].sum() + 0.5 * BUCKETS) for x in languages])
    weights = np.zeros((BUCKETS, codes.shape[1]))
    for bit, side in enumerate(codes.T):
        ones, zeros = shares[side > 0], shares[side < 0]
        if len(ones) and len(zeros):
            weights[:, bit] = np.log(ones.mean(axis=0)) - np.log(zeros.mean(axis=0))
    model = LanguageModel(languages, codes, weights, np.ones(codes.shape[1]))
    # A bit is trusted by the least margin with which it places a language's own texts.
    margins = np.stack([model.answers(counts[x]) for x in languages]) * codes
    trust = np.clip(margins.min(axis=0), 0.05, None)
    return LanguageModel(languages, codes, weights, trust / trust.sum())


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel | None:
    """Fit on texts with a known language; about ``max_rows`` a language are used, chosen by a hash of the text.

    The number of languages must be small enough for the driver. Without any text there is no model.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(1.0, max_rows / n) * (1 << 20)))))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")])

    def count(groups):
        held: dict[str, np.ndarray] = {}
        for group in groups:
            for lang, text in zip(group["lang"], group["text"]):
                held[lang] = held.get(lang, 0) + gram_counts(text)
        for lang, counts in held.items():
            at = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "gram": at, "n": counts[at]})

    found = sample.mapInPandas(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = {lang: np.zeros(BUCKETS, np.int64) for lang in sizes}
    for lang, gram, n in found.toPandas().itertuples(index=False):  # BUCKETS rows a language at most
        counts[lang][gram] = n
    return fit_languages(counts)


def language(model: LanguageModel | None, text: str = "text") -> Column:
    """(lang, score, ambiguous) of a text column; ``und`` with score 0 for NULL and texts without a letter."""

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        known = [
            model.identify(t) if model and t and any(map(str.isalpha, t)) else ("und", 0.0, False) for t in texts
        ]
        return pd.DataFrame(known, columns=["lang", "score", "ambiguous"])

    return identify(F.col(text))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a quarter of them, by a checksum of the id. False for a NULL id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document by a model that has not seen the held-out quarter."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = docs.select("doc_id", held_out().alias("held_out"), language(train_languages(docs.where(~held_out()))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")
