"""Find benchmark passages in documents with a prefix-filtered join.

A window is ``WINDOW`` consecutive words of a benchmark item. The words of each
window are ordered by how rare they are in the corpus. A document can only hold
the window where it holds the window's rarest word, so that word alone is
joined; the places it leaves must fit the document and match word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.text import alnum_split

WINDOW = 10
PASS_ROWS = 100_000  # window rows that one pass over the documents joins


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The distinct windows of every item: ``item``, ``window`` (words).

    An item of fewer words is one window; one without words has none.
    """
    words = items.select(F.col(item_id).alias("item"), alnum_split(F.col(text)).alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (WINDOW - 1), F.lit(1)))
    return words.select("item", "w", F.explode(starts).alias("s")).select(
        "item", F.slice("w", F.col("s"), F.lit(WINDOW)).alias("window")).distinct()


def _rarest_words(windows: DataFrame, words: DataFrame) -> DataFrame:
    """Each window with its rarest word and that word's place, by counts over
    all documents. Ties go to the word that sorts first."""
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = (words.select(F.explode("words").alias("word")).join(_small(vocabulary), "word")
              .groupBy("word").agg(F.count("*").alias("n")))
    placed = windows.select("item", "window", F.posexplode("window").alias("place", "word"))
    ranked = placed.join(counts, "word", "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("r")
    # A word that no document has rules its window out.
    return (ranked.groupBy("item", "window").agg(rarest).filter("r.n > 0")
            .select("item", "window", F.col("r.word").alias("word"), F.col("r.place").alias("place")))


def _small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if a bounded count shows that it is small."""
    return F.broadcast(df) if df.limit(PASS_ROWS + 1).count() <= PASS_ROWS else df


def _covered(spans: Column) -> Column:
    """Words under a sorted array of (start, length), overlaps counted once."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(a: Column, s: Column) -> Column:
        end = s.start + s.length
        fresh = F.greatest(end - F.greatest(a.end, s.start), F.lit(0))
        return F.struct(F.greatest(a.end, end).alias("end"), (a.n + fresh).alias("n"))

    return F.aggregate(spans, zero, add, lambda a: a.n)


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of benchmark windows by document text: ``text_md5``,
    ``item``, ``start`` (word number from 0) and ``length`` in words.

    Equal texts are reported once. The benchmark may have any size: the window
    table is joined in passes of a bounded number of rows, each broadcast.
    """
    words = docs.select(F.md5(F.coalesce(F.col(text), F.lit(""))).alias("text_md5"),
                        alnum_split(F.col(text)).alias("words"))
    rare = _rarest_words(item_windows(items), words).checkpoint()
    passes = -(-rare.count() // PASS_ROWS)
    found = None
    for k in range(max(passes, 1)):
        part = rare.filter(F.pmod(F.xxhash64("item", "window"), F.lit(max(passes, 1))) == k)
        places = words.select("text_md5", "words", F.posexplode("words").alias("at", "word"))
        start, length = F.col("at") - F.col("place"), F.size("window")
        fits = (start >= 0) & (start + length <= F.size("words"))
        same = F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window")
        hits = places.join(F.broadcast(part), "word").filter(fits & same).select(
            "text_md5", "item", start.alias("start"), length.alias("length"))
        found = hits if found is None else found.union(hits)
    return found.distinct()


def contamination(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Add to every document ``n_words``, ``n_hit`` (words inside a benchmark
    window), ``items`` (ids found, sorted as strings) and ``contaminated``.

    Null and empty texts have no words and are clean; repeated rows are judged
    alike; an item without an id marks words but is not listed.
    """
    hits = find_passages(docs, items, text).groupBy("text_md5").agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
        F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("__items"))
    hits = hits.select("text_md5", _covered(F.col("spans")).cast("long").alias("__hit"), "__items")
    marked = docs.withColumns({
        "text_md5": F.md5(F.coalesce(F.col(text), F.lit(""))),
        "n_words": F.size(alnum_split(F.col(text))).cast("long"),
    }).join(hits, "text_md5", "left")
    return marked.withColumns({
        "n_hit": F.coalesce("__hit", F.lit(0).cast("long")),
        "items": F.coalesce("__items", F.array().cast("array<string>")),
        "contaminated": F.col("__hit").isNotNull(),
    }).drop("text_md5", "__hit", "__items")
