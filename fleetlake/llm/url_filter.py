"""URL filtering by host rules and, where no rule fits, by two character models.

The models give each character of a URL's host and path a probability after the
characters before it, one learned from accepted and one from rejected URLs. The
order is variable: a context that was seen often counts for itself, a rare one
leans on the shorter context inside it (Witten-Bell smoothing).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text import ascii_lower

ORDER = 4  # characters of context
HELD_OUT = 5  # one example of so many sets the limit and is not learned from
SIGNS = 256  # size of the alphabet that unseen characters share
# Words that the names of unwanted hosts are often made of.
REJECTED_WORDS = ["spam", "casino", "bets", "pills", "viagra", "porn", "poker", "ads", "replica", "payday"]


class HostRule(NamedTuple):
    """Decides for a host and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path. Both are empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(url)), r"^[^?#]*", 0)
    return F.coalesce(ascii_lower(host), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(rules: list[HostRule], value: str) -> Column:
    """``value`` ("rule" or "verdict") of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        found = F.when(fits, r.host + r.path if value == "rule" else r.verdict).otherwise(found)
    return found


def _grams(urls: DataFrame) -> DataFrame:
    """One row per character of a URL: itself after its ORDER predecessors."""
    line = F.concat(F.lit("^" * ORDER), ascii_lower("address"), F.lit("$"))
    at = F.explode(F.sequence(F.lit(1), F.length("line") - ORDER))
    return urls.withColumn("line", line).withColumn("at", at).withColumn(
        "gram", F.substring("line", F.col("at"), F.lit(ORDER + 1))).drop("line", "at")


def _model(counts: DataFrame) -> DataFrame:
    """Log-likelihood difference, accepted less rejected, of every gram seen.

    ``counts`` has ``gram``, ``yes`` and ``no``. Orders are smoothed from the
    shortest up, each by joins on tables of distinct grams.
    """
    lower = None
    for order in range(ORDER + 1):
        own = counts.groupBy(F.expr(f"right(gram, {order + 1})").alias("gram")).agg(
            F.sum("yes").alias("yes"), F.sum("no").alias("no")).withColumn("context", F.expr(f"left(gram, {order})"))
        stats = own.groupBy("context").agg(*[f.alias(n) for c in ("yes", "no") for n, f in (
            (f"{c}_all", F.sum(c)), (f"{c}_kinds", F.count(F.when(F.col(c) > 0, 1))))])
        own = own.join(stats, "context")
        if lower is None:
            own = own.withColumns({"p_yes": F.lit(1 / SIGNS), "p_no": F.lit(1 / SIGNS)})
        else:
            own = own.withColumn("shorter", F.expr(f"right(gram, {order})")).join(lower, "shorter")

        def smoothed(c: str) -> Column:
            kinds = F.greatest(F.col(f"{c}_kinds"), F.lit(1))
            return (F.col(c) + kinds * F.col(f"p_{c}")) / (F.col(f"{c}_all") + kinds)

        lower = own.select(F.col("gram").alias("shorter"), smoothed("yes").alias("p_yes"), smoothed("no").alias("p_no"))
    return lower.select(F.col("shorter").alias("gram"), (F.log("p_yes") - F.log("p_no")).alias("gain"))


def score_urls(urls: DataFrame) -> DataFrame:
    """``address`` and ``score``, the difference per character, of distinct URLs.

    ``urls`` has ``address`` and ``accepted`` (boolean; null: not learned from).
    Without rejected URLs the accepted model is compared with equal odds.
    """
    grams = _grams(urls)
    counts = grams.groupBy("gram").agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    gains = _model(counts.checkpoint())
    return grams.join(gains, "gram").groupBy("address").agg(F.avg("gain").alias("score"))


def _limit(scores: DataFrame) -> float:
    """The middle between the median scores of accepted and rejected examples, zero at most.

    Some unwanted URLs are always among the accepted examples. They hardly move a
    median, while a limit that spares them all would block next to nothing.
    """
    medians = scores.groupBy("accepted").agg(F.percentile_approx("score", 0.5).alias("score")).collect()
    return min(sum(r["score"] for r in medians) / 2, 0.0) if len(medians) == 2 else 0.0


def judge_urls(pages: DataFrame, rules: list[HostRule], rejected_words: list[str] = REJECTED_WORDS) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` to every row.

    The longest fitting rule decides. Elsewhere a URL is blocked if its score is
    below a limit set on held-out examples. Rejected examples are the
    hosts with one of ``rejected_words`` as a part of their name; accepted ones are
    those that hold no such word anywhere and that no rule blocks. All others are
    judged, but not learned from. Unwanted hosts whose names hold no such word are
    learned as accepted, so those with a spelling of their own can pass. Repeated rows are judged alike; a URL without
    a host has an empty address, which is scored like any other.
    """
    host, path = url_parts(F.col("url"))
    split = pages.withColumns({"host": host, "path": path}).withColumn("__address", F.concat("host", "path"))
    words = "|".join(rejected_words)
    unclear = F.col("host").rlike(words) | F.coalesce(matching_rule(rules, "verdict") == "block", F.lit(False))
    example = F.when(F.col("host").rlike(rf"(^|[.-])({words})([.-]|$)"), False).when(~unclear, True)
    distinct = split.groupBy(F.col("__address").alias("address")).agg(F.bool_and(example).alias("accepted")).checkpoint()
    held_out = F.crc32("address") % HELD_OUT == 0
    scores = score_urls(distinct.withColumn("accepted", F.when(~held_out, F.col("accepted")))).checkpoint()
    examples = scores.join(distinct.filter("accepted is not null"), "address")
    least = _limit(examples.filter(held_out))
    judged = split.join(scores.withColumnRenamed("address", "__address"), "__address")
    by_model = F.when(F.col("score") < least, "block").otherwise("allow")
    return judged.drop("__address").withColumns({
        "rule": matching_rule(rules, "rule"), "verdict": F.coalesce(matching_rule(rules, "verdict"), by_model)})
