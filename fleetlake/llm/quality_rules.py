"""Document quality rules: a table of thresholds compiled into one projection.

Text statistics are computed inside each row by Spark's own functions, so a
document is judged where it is read, without a shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text import BLANKS, blank_split, let

SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words of a repeated phrase

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = [
    "the", "and", "of", "to", "in", "is", "that", "for", "with", "was", "on", "it", "by", "are", "be", "this",
    "le", "la", "les", "de", "des", "et", "en", "un", "une", "du", "que", "qui", "dans", "pour", "par", "sur",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "ein", "eine", "auf", "für",
    "el", "los", "las", "y", "se", "una", "con", "por", "para", "su",
]


class Rule(NamedTuple):
    """A document passes if ``metric`` lies within ``low`` and ``high``."""

    metric: str
    low: float | None = None
    high: float | None = None


RULES = [
    Rule("mean_word_chars", low=2, high=25),
    Rule("symbols_per_word", high=0.3),
    Rule("shouts_per_word", high=0.3),
    Rule("stop_word_ratio", low=0.02),
    Rule("duplicate_line_ratio", high=0.5),
]


def _repeat_words(hashes: Column) -> Column:
    """Words inside a run of WINDOW words that the document has twice or more."""
    starts = F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))
    windows = F.transform(F.slice(hashes, F.lit(1), starts),
                          lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeated(by_hash: Column) -> Column:
        def start(x: Column, i: Column) -> Column:
            twin = (x.h == F.get(by_hash, i - 1).h) | (x.h == F.get(by_hash, i + 1).h)
            return F.when(twin, x.i)
        return F.sort_array(F.array_compact(F.transform(by_hash, start)))

    def count(w: Column) -> Column:
        pairs = F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
            let(F.sort_array(pairs), lambda s: let(repeated(s), covered)))

    return let(windows, count)


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics that rules refer to.

    Counts are long: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``; ratios are double, 0 where a text
    has no words. A null text counts as empty. Columns of these names in ``df``
    are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    staged = df.withColumns({
        "__words": blank_split(F.col(text)),
        "__lines": F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""),
        "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"),
        "word_chars": F.length(F.translate(whole, BLANKS, "")).cast("long"),
        "__shouts": F.length(whole) - F.length(F.translate(whole, "!", "")),
    })
    staged = staged.withColumns({
        "n_words": F.size("__words").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        # One more than there are, so that a short text is not judged by a single word.
        "__stops": F.size(F.filter("__words", lambda w: w.isin(STOP_WORDS))) + 1,
        "__hashes": F.transform("__words", lambda w: F.xxhash64(w)),
    })

    def per(part: str, whole: Column) -> Column:
        return F.when(whole > 0, F.col(part) / whole).otherwise(0.0)

    words = F.col("n_words")
    return staged.withColumns({
        "n_repeat_words": _repeat_words(F.col("__hashes")).cast("long"),
        "mean_word_chars": per("word_chars", words),
        "symbols_per_word": per("n_symbols", words),
        "shouts_per_word": per("__shouts", words),
        # There are no lists for other scripts than Latin, whose letters take two bytes or more.
        "stop_word_ratio": F.when(2 * F.octet_length(whole) > 3 * F.length(whole), 1.0).otherwise(per("__stops", words)),
        "duplicate_line_ratio": per("n_dup_lines", F.size("__lines")),
    }).drop("__words", "__lines", "__shouts", "__stops", "__hashes")


def passes(rules: list[Rule]) -> Column:
    """One boolean expression that holds where every rule does."""
    terms = [F.col(r.metric) >= r.low for r in rules if r.low is not None]
    terms += [F.col(r.metric) <= r.high for r in rules if r.high is not None]
    return reduce(lambda a, b: a & b, terms, F.lit(True))


def judge(df: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """Add text statistics, ``base_failed`` and ``kept`` to every row.

    The base check fails texts of under 10 words (null and empty ones too) and
    texts with over 20 % of their words in repeated phrases; ``kept`` also needs
    every rule to hold. Rows stay as they are, repeated ones included. The rule on
    stop words knows English, French, German and Spanish; it passes texts in other
    scripts than Latin and fails texts in other languages written in Latin letters.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = text_statistics(df, text).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & passes(rules))


def keep_passing(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that the base check and all rules keep, as they are."""
    judged = judge(docs, text)
    # A filter would be moved below the statistics, which would then be computed
    # again for each of their uses. Exploding a null drops the row where it is.
    once = F.explode(F.when(F.col("kept"), F.array(F.lit(True))))
    return judged.select(*docs.columns, once.alias("__kept")).drop("__kept")
