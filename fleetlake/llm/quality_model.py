"""Document quality by a generalised additive model with pairwise interactions.

Every feature is cut into bins. Shallow trees are boosted on one feature after
the other, cycle by cycle, and summed into one lookup table per feature; then the
pairs of features that explain most of what is left get tables too. A score is
the sum of a document's table entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.quality_rules import text_statistics

FEATURES = ["log_words", "mean_word_chars", "symbols_per_word", "shouts_per_word", "stop_word_ratio",
            "duplicate_line_ratio", "repeat_ratio"]
TRAIN_ROWS = 20_000  # labelled documents that a model is fitted on at most
BINS = 32
CYCLES = 150
PAIRS = 4  # interactions
RATE = 0.1
DAMPING = 5.0  # added to a leaf's weight, against leaves of few rows


def _leaf(gradient: float, weight: float) -> float:
    return RATE * gradient / (weight + DAMPING)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + DAMPING)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value per bin of a tree that cuts the bins where it gains most."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(gain.argmax()) + 1
        return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), _leaf(g.sum(), h.sum()))


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Best tree with one cut on each of two features, and what it gains."""
    def quarters(x: np.ndarray) -> np.ndarray:
        low = x.cumsum(0).cumsum(1)
        rows, columns, all_ = low[:, -1:], low[-1:, :], low[-1, -1]
        return np.stack([low, rows - low, columns - low, all_ - rows - columns + low])

    qg, qh = quarters(g), quarters(h)
    gain = _gain(qg, qh).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    a, b, c, d = (_leaf(x, y) for x, y in zip(qg[:, i, j], qh[:, i, j]))
    out = np.empty_like(g)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = a, b, c, d
    return out, float(gain.max())


@dataclass
class AdditiveModel:
    """Bin limits and lookup tables; scores are log-odds until ``predict``."""

    cuts: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, k], side="right") for k, c in enumerate(self.cuts)], axis=1)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of feature values."""
        b = self.bins(x)
        total = self.base + sum(t[b[:, k]] for k, t in enumerate(self.tables))
        for (i, j), table in self.pairs.items():
            total = total + table[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost the tables on features ``x`` (rows by features) and labels 0 or 1.

    Labels of one kind only, or none at all, give a model of their smoothed mean.
    """
    levels = np.linspace(0, 1, BINS + 1)[1:-1]
    cuts = [np.unique(np.quantile(c, levels)) if len(c) else np.empty(0) for c in x.T]
    mean = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(mean / (1 - mean)))
    model = AdditiveModel(cuts, base, [np.zeros(len(c) + 1) for c in cuts])
    if len(np.unique(y)) < 2:
        return model
    b, odds = model.bins(x), np.full(len(y), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return y - p, p * (1 - p)

    for _ in range(CYCLES):
        for k, table in enumerate(model.tables):
            g, h = (np.bincount(b[:, k], s, len(table)) for s in slopes())
            step = _tree(g, h)
            table += step
            odds += step[b[:, k]]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        at = b[:, i] * shape[1] + b[:, j]
        g, h = (np.bincount(at, s, shape[0] * shape[1]).reshape(shape) for s in slopes())
        return g, h

    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -_pair_tree(*grid(*p))[1])
    model.pairs = {p: np.zeros((len(model.tables[p[0]]), len(model.tables[p[1]]))) for p in ranked[:PAIRS]}
    for _ in range(CYCLES):
        for (i, j), table in model.pairs.items():
            step, _ = _pair_tree(*grid(i, j))
            table += step
            odds += step[b[:, i], b[:, j]]
    return model


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the FEATURES of every text; null and empty texts have zeros."""
    return text_statistics(docs, text).withColumns({
        "log_words": F.log1p("n_words"),
        "repeat_ratio": F.when(F.col("n_words") > 0, F.col("n_repeat_words") / F.col("n_words")).otherwise(0.0)})


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text") -> AdditiveModel:
    """Fit a model on labelled documents: ``labels`` has the id and ``label``.

    At most about TRAIN_ROWS of the labels are used, chosen by a hash of the id;
    a null label or id counts as none. Repeated labels weigh as often as they occur.
    """
    known = labels.dropna(subset=[id_column, "label"])
    share = max(known.count() // TRAIN_ROWS, 1)
    chosen = known.filter(F.pmod(F.xxhash64(id_column), F.lit(share)) == 0)
    rows = with_features(docs.join(F.broadcast(chosen), id_column), text).select(*FEATURES, "label").toPandas()
    return fit(rows[FEATURES].to_numpy(float), rows["label"].to_numpy(float))


def with_score(rows: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability of label 1, to rows that have the FEATURES.

    The tables are constants of the plan, and a score is a sum of array entries.
    """
    def number(cuts: np.ndarray, value: Column) -> Column:
        return sum(((value >= float(c)).cast("int") for c in cuts), F.lit(0))

    def entry(table: np.ndarray, at: Column) -> Column:
        return F.get(F.array(*[F.lit(float(v)) for v in table.ravel()]), at)

    bins = [f"__bin{k}" for k in range(len(FEATURES))]
    binned = rows.withColumns({b: number(c, F.col(f)) for b, c, f in zip(bins, model.cuts, FEATURES)})
    total = sum((entry(t, F.col(b)) for b, t in zip(bins, model.tables)), F.lit(model.base))
    for (i, j), table in model.pairs.items():
        total = total + entry(table, F.col(bins[i]) * table.shape[1] + F.col(bins[j]))
    return binned.withColumn("score", 1 / (1 + F.exp(-total))).drop(*bins)
