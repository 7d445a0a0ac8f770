"""Find secrets in texts: known formats, and strings too random to be words.

Known formats are assignments to names like ``password``, access keys and long
hexadecimal strings. Every other long unbroken string is a candidate: a window slides
over it while the sum that its entropy follows from is kept up to date, and the
string is reported if the Shannon entropy of any window passes the limit for the
string's class of characters, unless an allow-list pattern covers it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = "(?:" + "|".join(
    "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in name)
    for name in ("password", "passwd", "secret", "token", "api_?key")
) + ")[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
SHORTEST_VALUE = 6

WINDOW = 20
CANDIDATE = f"[A-Za-z0-9+/_-]{{{WINDOW},}}"

#: Classes of candidate strings with the entropy, in bits a character, from which a window of them is suspect.
LIMITS = (("^[0-9A-Fa-f]+$", 3.0), ("^[A-Za-z/_-]+$", 4.0), ("", 3.6))

#: Candidates that are no secrets: UUIDs and numbers.
ALLOWED = "^[/_-]*[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}[/_-]*$|^[0-9/_-]*$"

#: Characters of the parts between slashes, underscores and hyphens.
PART = "[A-Za-z0-9+]"

#: A part with a placeholder word in it. It is no secret, but other parts of the same string may be.
PLACEHOLDER = f"(?<!{PART}){PART}*?(?i:example|sample|placeholder|dummy|xxxx|abcdef|123456){PART}*"

#: What parts of paths and names look like: reportFinal2, README, 2024, i18n.
WORD = "[A-Z]?[a-z]+(?:[A-Z][a-z]+){0,4}[0-9]{0,4}|[A-Z]+[0-9]{0,4}|[0-9]+|[a-z]?[0-9]{1,3}[a-z]{1,3}"

#: Found in strings that are not a path or name: a long part, or one that doesn't look like a word or number.
NO_NAME = f"{PART}{{15}}|(?<!{PART})(?!(?:{WORD})(?!{PART})){PART}"


#: Items of a long array that are worked on together, as appending to an array copies it.
SLICE = 256


def in_slices(array: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(SLICE)), lambda i: F.slice(array, i, SLICE))


def _positions(kind: str, text: str, regex: str, keep: Column, detail: Column) -> Column:
    """Spans (start, place of the kind, end) of a regular expression's matches in ``text`` for which ``keep`` holds.

    ``detail`` is an array with a value for each match, and ``keep`` tells from its column name
    ``one.detail`` whether the match counts. Matches and the pieces between them give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(f"({regex})"), F.lit(1))
    sizes = F.zip_with(
        F.split(text, regex, -1), F.arrays_zip(found.alias("match"), detail.alias("detail")),
        lambda gap, one: F.struct(F.length(gap).alias("gap"), F.length(one["match"]).alias("size"), one["detail"].alias("detail")),
    )
    none = F.array().cast("array<struct<start: int, place: int, end: int>>")

    def step(done: Column, one: Column) -> Column:
        start = done["at"] + one["gap"]
        end = start + F.coalesce(one["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("place"), end.alias("end"))
        counts = one["size"].isNotNull() & keep(one["detail"])
        return F.struct(
            end.alias("at"), F.when(counts, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans")
        )

    def whole_slice(done: Column, part: Column) -> Column:
        own = F.aggregate(part, F.struct(done["at"].alias("at"), none.alias("spans")), step)
        # A one-element array hands the slice's spans on, so that they are worked out once.
        return F.transform(
            F.array(own), lambda o: F.struct(o["at"].alias("at"), F.array_append(done["parts"], o["spans"]).alias("parts"))
        )[0]

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start: int, place: int, end: int>>>").alias("parts"))
    # Likewise for the array itself: each slice would work it out again.
    spans = F.transform(
        F.array(sizes), lambda whole: F.aggregate(in_slices(whole), start, whole_slice, lambda done: F.flatten(done["parts"]))
    )[0]
    return F.when(F.col(text).rlike(regex), spans).otherwise(none)


def window_entropy(string: Column) -> Column:
    """The highest Shannon entropy, in bits, of any ``WINDOW`` consecutive characters; 0 for shorter strings.

    The entropy of a window follows from the sum of n * log2(n) over the counts n of its characters.
    When the window moves, only the counts of the characters that leave and enter change that sum.
    """
    terms = [n * math.log2(n) if n else 0.0 for n in range(WINDOW + 2)]
    steps = F.array(*(F.lit(b - a) for a, b in zip(terms, terms[1:])))

    def count(window: Column, char: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, char, F.lit("")))

    def leave(done: Column) -> Column:
        full = F.length(done["window"]) == WINDOW
        lost = F.get(steps, count(done["window"], F.left(done["window"], F.lit(1))) - 1)
        return F.struct(
            F.when(full, F.substring(done["window"], 2, WINDOW)).otherwise(done["window"]).alias("window"),
            F.when(full, done["sum"] - lost).otherwise(done["sum"]).alias("sum"),
            done["best"].alias("best"),
        )

    def enter(done: Column, char: Column) -> Column:
        total = done["sum"] + F.get(steps, count(done["window"], char))
        entropy = F.when(F.length(done["window"]) == WINDOW - 1, math.log2(WINDOW) - total / WINDOW).otherwise(0.0)
        return F.struct(
            F.concat(done["window"], char).alias("window"),
            total.alias("sum"),
            F.greatest(done["best"], entropy).alias("best"),
        )

    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    # A one-element array hands the smaller window on, so that it is worked out once.
    move = lambda done, char: F.transform(F.array(leave(done)), lambda less: enter(less, char))[0]
    return F.aggregate(F.split(string, ""), start, move, lambda done: done["best"])


def is_random(string: Column) -> Column:
    """Whether a candidate string, without placeholders, has a window above its class's limit and is not on the allow-list."""

    def judge(rest: Column) -> Column:
        limit = F.lit(LIMITS[-1][1])
        for regex, bits in reversed(LIMITS[:-1]):
            limit = F.when(rest.rlike(regex), bits).otherwise(limit)
        return ~rest.rlike(ALLOWED) & rest.rlike(NO_NAME) & (window_entropy(rest) >= limit)

    # A one-element array hands the rest on, so that it is worked out once.
    return ~string.rlike(ALLOWED) & F.transform(F.array(F.regexp_replace(string, PLACEHOLDER, "")), judge)[0]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(document id, known, spans): spans of known formats, and all spans with the random strings added.

    A span is (start, place of its kind in ``KINDS``, end) in code points, the end
    exclusive, and both arrays are in that order. Matches of one kind never overlap; a random string is
    left out if it overlaps a span of a known format. NULL texts count as empty. Rows with
    equal ids keep a row each. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    values = F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(1))
    random = F.regexp_extract_all("text", F.lit(f"({CANDIDATE})"), F.lit(1))
    always, nothing = (lambda detail: F.lit(True)), F.array().cast("array<string>")
    known = F.concat(
        _positions("assign", "text", ASSIGN, lambda value: F.length(value) >= SHORTEST_VALUE, values),
        _positions("access", "text", ACCESS, always, nothing),
        _positions("hex", "text", HEX, always, nothing),
    )
    found = rows.select(
        "id",
        F.array_sort(known).alias("known"),
        _positions("entropy", "text", CANDIDATE, is_random, random).alias("random"),
    )
    meets = lambda a, start, end: (a["start"] < end) & (start < a["end"])

    def apart_in(part: Column) -> Column:
        """The random strings of a slice that overlap none of the known spans near it."""
        near = F.filter("known", lambda k: meets(k, F.element_at(part, 1)["start"], F.element_at(part, -1)["end"]))
        return F.transform(F.array(near), lambda own: F.filter(part, lambda r: ~F.exists(own, lambda k: meets(k, r["start"], r["end"]))))[0]

    nobody = F.array().cast("array<struct<start: int, place: int, end: int>>")
    apart = F.when(F.size("random") > 0, F.flatten(F.transform(in_slices(F.col("random")), apart_in))).otherwise(nobody)
    return found.select(F.col("id").alias(id_col), "known", F.array_sort(F.concat("known", apart)).alias("spans"))


def listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["place"]), s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts by known format, a digest of those spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
    count = lambda place: F.size(F.filter("known", lambda s: s["place"] == place)).cast("long")
    return found.select(
        "doc_id",
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:3])),
        F.sha2(listed("known"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
