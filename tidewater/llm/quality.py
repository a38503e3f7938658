"""Text quality as a sparse ensemble of rules over text statistics.

Boosted trees are grown on a bounded sample of labelled texts. Every path in
them becomes a rule, a conjunction of thresholds. An L1-penalised logistic
regression keeps few rules, and these become one column expression, so scoring
is a single pass over the texts without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Condition = tuple[str, bool, float]  # statistic, whether above, threshold


def text_statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a text, each from the whole of it; all are 0 for an empty one."""
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.filter(F.split(text, r"[\s]+"), lambda w: w != "")
    n_words = F.greatest(F.size(words), F.lit(1))
    marks = F.regexp_replace(text, r"[\p{L}\p{N}\s]+", " ")
    return {
        "log_chars": F.log1p(F.length(text)),
        "word_length": F.length(text) / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "distinct_per_root": F.size(F.array_distinct(words)) / F.sqrt(n_words),
        "marks": F.length(F.regexp_replace(marks, " ", "")) / chars,
        "marks_in_rows": F.regexp_count(marks, F.lit("[^ ]{2,}")) / n_words,
        "bars": F.regexp_count(marks, F.lit(r"\|")) / n_words,
        "capitals": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) / chars,
        "digits": F.length(F.regexp_replace(text, r"[^0-9]+", "")) / chars,
    }


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a score is the logistic function of the base and the weights of the rules that hold."""

    base: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        """The score as an expression over the columns of `text_statistics`."""
        total = F.lit(self.base)
        for conditions, weight in self.rules:
            holds = F.lit(True)
            for name, above, threshold in conditions:
                holds = holds & ((F.col(name) > threshold) if above else (F.col(name) <= threshold))
            total = total + F.when(holds, F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_paths(binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int, bins: int, least: int = 20) -> list[tuple[list[tuple[int, bool, int]], np.ndarray, float]]:
    """Every path of a regression tree: its conditions, the rows it holds and its value."""
    done, open_ = [], [([], np.arange(len(binned)))]
    while open_:
        path, rows = open_.pop()
        g, h = gradient[rows], hessian[rows]
        value = g.sum() / (h.sum() + 1)
        if path:
            done.append((path, rows, value))
        best = (1e-6, None)
        if len(path) < depth and len(rows) > least:
            for f in range(binned.shape[1]):
                left_g = np.cumsum(np.bincount(binned[rows, f], g, bins))[:-1]
                left_h = np.cumsum(np.bincount(binned[rows, f], h, bins))[:-1]
                gain = left_g**2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1) - g.sum() * value
                gain[(left_h < 1) | (h.sum() - left_h < 1)] = 0
                if gain.max() > best[0]:
                    best = (gain.max(), (f, int(gain.argmax())))
        if best[1]:
            f, at = best[1]
            above = binned[rows, f] > at
            open_ += [([*path, (f, True, at)], rows[above]), ([*path, (f, False, at)], rows[~above])]
    return done


def fit_rules(values: np.ndarray, labels: np.ndarray, names: list[str], trees: int = 30, depth: int = 3, penalty: float = 0.002, steps: int = 400) -> RuleEnsemble:
    """Grow trees, turn their paths into rules and weigh these by L1-penalised logistic regression."""
    rate = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(rate / (1 - rate)))
    if len(set(labels.tolist())) < 2:
        return RuleEnsemble(base, ())
    cuts = [np.unique(np.quantile(values[:, f], np.linspace(0, 1, 33)[1:-1])) for f in range(values.shape[1])]
    binned = np.stack([np.searchsorted(c, values[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    margin, found = np.full(len(labels), base), {}
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        paths = tree_paths(binned, labels - p, p * (1 - p), depth, 33)
        parents = {tuple(path[:-1]) for path, _, _ in paths}
        for path, rows, value in paths:
            if tuple(path) not in parents:
                margin[rows] += 0.3 * value
            found[tuple(sorted(path))] = rows
    rules = list(found)
    holds = np.zeros((len(labels), len(rules)), np.float32)
    for k, rule in enumerate(rules):
        holds[found[rule], k] = 1
    # Accelerated proximal gradient; the step is the inverse of the largest curvature.
    vector = np.ones(len(rules), np.float32)
    for _ in range(15):
        vector = holds.T @ (holds @ vector)
        vector /= np.linalg.norm(vector)
    step = 4 * len(labels) / (float(np.linalg.norm(holds @ vector)) ** 2 + len(labels))
    weights = ahead = np.zeros(len(rules))
    base_ahead, momentum = base, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(holds @ ahead.astype(np.float32) + base_ahead))) - labels
        moved = ahead - step * (holds.T @ error.astype(np.float32)) / len(labels)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        moved_base = base_ahead - step * error.mean()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        base_ahead = moved_base + (momentum - 1) / following * (moved_base - base)
        weights, base, momentum = moved, float(moved_base), following
    kept = [(tuple((names[f], above, float(cuts[f][at])) for f, above, at in rules[k]), float(weights[k])) for k in np.flatnonzero(weights)]
    return RuleEnsemble(base, tuple(kept))


def held_out(id_col: str) -> Column:
    """Whether a row belongs to the fifth of all ids that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most_rows: int = 20_000) -> RuleEnsemble:
    """Fit the ensemble to labelled texts outside the held-out fifth.

    At most `most_rows` labels are used, picked by a hash of their ids; rows with
    a null id or label are passed over. Without both labels among them, every
    text gets the same score.
    """
    usable = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
    usable = usable.groupBy(F.col(id_col).alias("__id")).agg(F.max(label_col).alias("__label"))
    sample = usable.orderBy(F.xxhash64("__id"), "__id").limit(most_rows)
    texts = docs.select(F.col(id_col).alias("__id"), F.coalesce(F.col(text_col), F.lit("")).alias("__text")).join(F.broadcast(sample), "__id")
    statistics = text_statistics(F.col("__text"))
    rows = texts.select("__id", "__label", *[c.cast("double").alias(n) for n, c in statistics.items()]).toPandas().sort_values(["__id", *statistics])
    return fit_rules(rows[list(statistics)].to_numpy(), rows["__label"].to_numpy(np.float64), list(statistics))


def score_quality(docs: DataFrame, model: RuleEnsemble, text_col: str = "text") -> DataFrame:
    """Add quality_score, from 0 to 1, to every row; a null text scores as an empty one.

    All columns of `docs` stay, but for one named quality_score, which is replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    statistics = text_statistics(F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    scored = docs.select(row.alias("row"), *[c.cast("double").alias(n) for n, c in statistics.items()]).withColumn("score", model.score())
    return scored.select(*[F.col(f"row.`{c}`") for c in docs.columns if c != "quality_score"], F.col("score").alias("quality_score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs.select("doc_id", "text"), learn_quality(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
