"""A dataset manifest as a tree of hashes, with a proof for every row.

Rows are leaves. In each group (a source, say) WIDTH neighbours at a time are
hashed together, level by level, until one node is left. The nodes of all groups
are hashed together in the same way and give the root. A row's proof holds the
neighbours on its way up, so anyone who has the row, the proof and the root can
tell whether the row was changed.

Proofs are made a page of neighbouring leaves at a time. Leaves of a page derive
most of the nodes they need from each other. Only the missing ones are looked up,
once for the whole page.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetlake.llm.numbering import number_rows, stored

BITS = 4
WIDTH = 1 << BITS  # nodes hashed together
PAGE = 4096  # leaves whose proofs are made together
TOP = -1  # number of the tree over all groups
DIGITS = 64  # of a digest


class Manifest(NamedTuple):
    """``leaves``: the given rows with their numbers (see ``number_rows``);
    ``nodes``: ``tree``, ``level``, ``place``, ``digest`` of every node;
    ``root``: null if there are no rows."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def row_digest(*values: Column) -> Column:
    """SHA-256 of values, each written as its length in bytes, a colon and the
    value, or as ``-`` if null. No two different rows are written alike."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(written, values)), 256)


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels of trees whose lowest level is given: ``tree``, ``level``,
    ``place``, ``size`` (nodes of the tree on that level), ``digest``."""
    levels = [nodes.select("tree", F.lit(0).alias("level"), "place", "size", "digest")]
    widest = nodes.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        runs = levels[-1].filter("size > 1").groupBy(
            "tree", (F.col("level") + 1).alias("level"), F.shiftright("place", BITS).alias("run"),
            (F.shiftright(F.col("size") - 1, BITS) + 1).alias("size"))
        parts = F.sort_array(F.collect_list(F.struct("place", "digest")))
        levels.append(stored(runs.agg(F.sha2(F.concat_ws("", parts["digest"]), 256).alias("digest")).select(
            "tree", "level", F.col("run").alias("place"), "size", "digest"), "nodes"))
        widest = (widest - 1 >> BITS) + 1
    return levels


def build(rows: DataFrame, group: str, order: list[str], digest: str = "leaf") -> Manifest:
    """Hash rows, whose own hash is in ``digest``, to one root.

    Leaves of a group ascend by ``order``, then by digest, so rows that are equal
    in ``order`` or repeated have a fixed place too. Nulls come first.
    """
    leaves = stored(number_rows(rows, group, [*order, digest], PAGE), "leaves")
    lower = _levels(leaves.select(F.col("group_place").alias("tree"), "place", "size", F.col(digest).alias("digest")))
    groups = leaves.select(F.col("group_place").alias("tree"), "groups").distinct()
    tops = reduce(DataFrame.union, lower).filter("size = 1").join(groups, "tree")
    upper = _levels(stored(tops.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"),
                                       F.col("groups").alias("size"), "digest"), "group-roots"))
    root = upper[-1].filter("size = 1").first()
    nodes = reduce(DataFrame.union, lower + upper).drop("size")
    return Manifest(leaves, nodes, root and root["digest"])


def missing_nodes(spans: DataFrame) -> DataFrame:
    """Coordinates of the nodes that proofs need and that the page's own leaves
    don't give. ``spans`` has ``page``, ``tree``, ``size`` and the page's ``first``
    and ``last`` leaf of the tree, between which it has all leaves."""
    at = spans.select("*", F.explode(F.sequence(F.lit(0), F.lit(64 // BITS - 1))).alias("level"))
    up = F.col("level") * BITS
    for name, value in (("first", F.col("first")), ("last", F.col("last")), ("end", F.col("size") - 1)):
        at = at.withColumn(name, F.call_function("shiftright", value, up))
    left = F.expr(f"filter(sequence(first - first % {WIDTH}, first), p -> p < first)")
    right = F.expr(f"filter(sequence(last, least(end, last - last % {WIDTH} + {WIDTH - 1})), p -> p > last)")
    return at.filter("end > 0").select("page", "tree", "level", F.explode(F.concat(left, right)).alias("place"))


def _proofs(fetched: dict, tree: int, size: int, first: int, digests: list[str], above: list[str]) -> tuple:
    """Proofs and top of a tree, given neighbouring leaves of it from ``first`` on.
    ``above`` is what follows the top's own proof. Returns proofs of the leaves."""
    levels, level = [], 0
    while size > 1:
        start, after = first - first % WIDTH, first + len(digests)
        end = min(size, (after - 1) // WIDTH * WIDTH + WIDTH)
        row = [fetched[tree, level, p] for p in range(start, first)] + digests
        row += [fetched[tree, level, p] for p in range(after, end)]
        runs = ["".join(row[k:k + WIDTH]) for k in range(0, len(row), WIDTH)]
        levels.append((first - start, len(digests), runs))
        digests = [sha256(r.encode()).hexdigest() for r in runs]
        first, size, level = start >> BITS, (size - 1 >> BITS) + 1, level + 1
    proofs = [above]
    for skipped, n, runs in reversed(levels):
        cuts = [(k >> BITS, k % WIDTH * DIGITS) for k in range(skipped, skipped + n)]
        proofs = [runs[r][:c] + runs[r][c + DIGITS:] + proofs[r] for r, c in cuts]
    return proofs, digests[0]


def _expand(leaves: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    """Proofs of one page's leaves from its own digests and the fetched nodes."""
    keys = zip(nodes["tree"].tolist(), nodes["level"].tolist(), nodes["place"].tolist())
    fetched = dict(zip(keys, nodes["digest"]))
    leaves = leaves.sort_values(["group_place", "place"], ignore_index=True)
    trees = [t for _, t in leaves.groupby("group_place", sort=False)]
    size, first, digests = [], [], []
    for t in trees:
        size.append(int(t["size"].iloc[0]))
        first.append(int(t["place"].iloc[0]))
        digests.append(t["digest"].tolist())
    numbers = [int(t["group_place"].iloc[0]) for t in trees]
    own = [_proofs(fetched, *of, "") for of in zip(numbers, size, first, digests)]
    above, root = _proofs(fetched, TOP, int(leaves["groups"].iloc[0]), numbers[0], [top for _, top in own], "")
    leaves["group_root"] = [top for t, (_, top) in zip(trees, own) for _ in range(len(t))]
    leaves["proof"] = [low + high for (lower, _), high in zip(own, above) for low in lower]
    leaves["root"] = root
    return leaves[["group_place", "place", "group_root", "root", "proof"]]


def prove(manifest: Manifest, digest: str = "leaf") -> DataFrame:
    """Every leaf with ``group_root``, ``root`` and ``proof``: the digests of its
    neighbours from the lowest level up, without anything between them."""
    leaves = manifest.leaves
    in_group = leaves.groupBy("page", F.col("group_place").alias("tree"), "size").agg(
        F.min("place").alias("first"), F.max("place").alias("last"))
    among = leaves.groupBy("page", F.lit(TOP).cast("long").alias("tree"), F.col("groups").alias("size")).agg(
        F.min("group_place").alias("first"), F.max("group_place").alias("last"))
    fetched = missing_nodes(in_group.union(among)).join(manifest.nodes, ["tree", "level", "place"]).select(
        F.col("page").alias("wanted_by"), "tree", "level", "place", "digest")
    own = leaves.select("page", "group_place", "groups", "place", "size", F.col(digest).alias("digest"))
    layout = "group_place long, place long, group_root string, root string, proof string"
    proofs = own.groupBy("page").cogroup(fetched.groupBy("wanted_by")).applyInPandas(_expand, layout)
    return leaves.join(proofs, ["group_place", "place"])


def fold(leaf: str, proof: str, spots: list[tuple[int, int]]) -> str:
    """The root that a leaf and its proof lead to. ``spots`` has the place and the
    number of nodes of each tree on the way."""
    at = 0
    for place, size in spots:
        while size > 1:
            run = place >> BITS
            width = min(WIDTH, size - (run << BITS))
            left = at + place % WIDTH * DIGITS
            end = at + (width - 1) * DIGITS
            leaf = sha256((proof[at:left] + leaf + proof[left:end]).encode()).hexdigest()
            place, size, at = run, (size - 1 >> BITS) + 1, end
    return leaf


@F.pandas_udf(StringType())
def folded_root(leaf: pd.Series, proof: pd.Series, place: pd.Series, size: pd.Series, group_place: pd.Series,
                groups: pd.Series) -> pd.Series:
    """The root that each leaf leads to by its proof: another than the manifest's
    root if the leaf is not the one that was hashed."""
    rows = zip(leaf, proof, place.tolist(), size.tolist(), group_place.tolist(), groups.tolist())
    return pd.Series([fold(own, path, [(p, n), (g, m)]) for own, path, p, n, g, m in rows], dtype=object)
