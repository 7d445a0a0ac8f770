"""Judge URLs by pattern rules that are looked up by their rarest literal token.

Every URL that a rule matches has the rule's literal tokens (runs of ASCII letters and
digits) as whole tokens. Of these, each rule is indexed by the one that the fewest URLs
have. A URL's tokens fetch its candidate rules, and only those run their regular expressions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.words import stored
from reelhouse.operators.joins import broadcast_if_small

TOKEN = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """A regular expression over host and path with a verdict; of several that match, the highest rank decides."""

    name: str
    kind: str
    verdict: str
    regex: str
    tokens: tuple[str, ...]
    rank: int


def _whole_tokens(literal: str, open_end: bool) -> tuple[str, ...]:
    """Tokens of a literal that starts at a token's edge; one at its end may go on in the URL."""
    ends = [m for m in re.finditer(TOKEN, literal) if not (open_end and m.end() == len(literal))]
    return tuple(dict.fromkeys(m[0] for m in ends))


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``; a longer rule outranks a shorter one."""
    name = host + path
    end = "" if path else "(?=/|$)"
    regex = f"^([^/]*\\.)?{re.escape(name)}{end}"
    return Rule(name, "site", verdict, regex, _whole_tokens(name, bool(path)), (1 << 20) + len(name))


def host_pattern(pattern: str, verdict: str) -> Rule:
    """Fits hosts in which a label starts with ``pattern``, where ``*`` stands for any characters. Ranks below site rules."""
    regex = "^([^/]*\\.)?" + "[^/]*".join(re.escape(part) for part in pattern.split("*"))
    return Rule(pattern, "pattern", verdict, regex, _whole_tokens(pattern.split("*")[0], True), len(pattern))


SITE_RULES = (
    site_rule("com", "/", "allow"),
    site_rule("example.com", "/en/", "block"),
    site_rule("www.example.com", "/en/", "allow"),
    site_rule("net", "/es/", "block"),
    site_rule("net", "/fr/", "block"),
)

#: Hosts of advertising, spam, gambling, adult and pill-selling sites.
UNWANTED_HOSTS = tuple(
    host_pattern(p, "block") for p in ("ads-", "spam-", "casino-", "free-bets.", "adult-", "porn-", "cheap-pills.")
)


ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def site_rules(table: DataFrame) -> DataFrame:
    """Rules for ``judge_urls`` from a table of sites with ``host``, ``path`` and ``verdict``, such as a published block list.

    Each row means the same as in ``site_rule``. A NULL path is empty, and rows without a host are left
    out. Where one site is listed with several verdicts, the last one in the alphabet decides.
    """
    host, path = F.translate("host", ASCII_UPPER, ASCII_LOWER), F.coalesce("path", F.lit(""))
    sites = table.where("host <> ''").select(F.concat(host, path).alias("name"), (path != "").alias("open"), "verdict")
    literal = F.regexp_replace("name", r"([\\.\[\]{}()*+?^$|])", r"\\$1")
    # In a URL the last token of an open end may go on.
    inner = F.regexp_extract_all("name", F.lit(f"({TOKEN})(?=[^A-Za-z0-9])"))
    return sites.select(
        "name",
        F.lit("site").alias("kind"),
        "verdict",
        F.concat(F.lit("^([^/]*\\.)?"), literal, F.when(F.col("open"), "").otherwise("(?=/|$)")).alias("regex"),
        F.array_distinct(F.when(F.col("open"), inner).otherwise(F.regexp_extract_all("name", F.lit(f"({TOKEN})")))).alias("tokens"),
        (F.lit(1 << 20) + F.length("name")).cast("long").alias("rank"),
    )


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), ASCII_UPPER, ASCII_LOWER)


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    schema = "array<struct<name: string, kind: string, verdict: string, regex: string, tokens: array<string>, rank: long>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps([asdict(r) for r in rules])), schema)))


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Rules with the ``token`` that the fewest URLs have; the empty token if a rule has none, which every URL has."""
    listed = rules.withColumn("token", F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))))
    seen = url_tokens.join(broadcast_if_small(listed.select("token").distinct()), "token").groupBy("token").agg(F.count("*").alias("urls"))
    rarity = F.struct(F.coalesce("urls", F.lit(0)), "token")
    rarest = listed.join(seen, "token", "left").groupBy("name", "kind", "verdict", "regex", "rank")
    return rarest.agg(F.min_by("token", rarity).alias("token"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] | DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path`` and the deciding rule's ``name``, ``kind`` and ``verdict``.

    ``rules`` are a few rules in a sequence or any number of them in a DataFrame with the fields of ``Rule``, as
    ``site_rules`` gives it. The last three columns are NULL where no rule matches. Rules of equal rank are decided by name. Each
    different host and path is judged once, however many pages have it. A NULL URL has an empty host
    and path. Other columns of ``pages`` are not read.
    """
    rows = pages.select(F.col(id_col), F.col(url_col).alias("url_"))
    rows = rows.select(id_col, url_host("url_").alias("host"), url_path("url_").alias("path"))
    target = F.concat("host", "path")
    targets = rows.select(target.alias("target")).distinct()
    found = F.array_distinct(F.array_append(F.regexp_extract_all("target", F.lit(f"({TOKEN})")), F.lit("")))
    tokens = targets.select("target", F.explode(found).alias("token"))
    table = rules if isinstance(rules, DataFrame) else _table(pages.sparkSession, rules)
    # Written out, the index has a known size, and Spark sends it to all tasks while it is small.
    index = stored(index_rules(table, tokens), "url-rules")
    hits = tokens.join(index, "token").where(F.rlike("target", F.col("regex")))
    best = hits.groupBy("target").agg(F.max(F.struct("rank", "name", "kind", "verdict")).alias("best"))
    return rows.join(best, target == best.target, "left").select(
        id_col, "host", "path", "best.name", "best.kind", "best.verdict"
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to allow or block every page's URL, and the site rule or host pattern that decided.

    Pages that no rule matches are allowed.
    """
    judged = judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"), (*SITE_RULES, *UNWANTED_HOSTS))
    return judged.select(
        "page_id",
        "host",
        "path",
        F.when(F.col("kind") == "site", F.col("name")).alias("rule"),
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
        F.when(F.col("kind") == "pattern", F.col("name")).alias("pattern"),
    )
