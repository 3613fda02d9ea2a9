"""A gradient-boosted tree binary classifier, trained with DataFrame aggregations and scored as one SQL expression."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    posexplode,
)

from shelfindex.storage.scratch import materialize, scratch_scope

N_BINS = 64


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``ridge`` is the L2 penalty on leaf values, and a split's gain must exceed ``min_gain``."""

    n_trees: int = 8
    depth: int = 3
    learning_rate: float = 0.6
    ridge: float = 1.0
    min_gain: float = 1.0


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node n has children 2n (values ``<=`` the threshold) and 2n + 1."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def sql(self, leaf_values: dict[int, float] | None = None, node: int = 1) -> str:
        """Build a SQL expression for each row's leaf value, or its leaf ID if ``leaf_values`` is omitted."""
        if node not in self.splits:
            return str(node) if leaf_values is None else f"{leaf_values[node]:.9f}D"
        feature, threshold = self.splits[node]
        return f"IF(`{feature}` <= {threshold}, {self.sql(leaf_values, 2 * node)}, {self.sql(leaf_values, 2 * node + 1)})"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble over integer features, whose outputs sum to the log-odds of the label."""

    base: float
    trees: tuple[Tree, ...] = ()

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        params: BoostingParams = BoostingParams(),
    ) -> BoostedTrees:
        """Minimise the logistic loss over all labelled rows. Features are bin indices from 0 to ``N_BINS - 1``.

        Rows with identical features are pre-aggregated once. Each tree level then takes one aggregation, which
        returns at most one row per node, feature and bin. With no training rows, the model predicts 0.5.
        """
        bin_cols = (
            least(greatest(col(name), lit(0)), lit(N_BINS - 1)).alias(name)
            for name in feature_cols
        )
        count_cols = (count("*").alias("n_all"), count_if(label_col).alias("n_true"))
        with scratch_scope(train_df.sparkSession):
            counts_df = materialize(
                train_df.dropna(subset=label_col).groupBy(*bin_cols).agg(*count_cols)
            )
            n_all, n_true = (
                n or 0 for n in counts_df.agg(F.sum("n_all"), F.sum("n_true")).first()
            )
            model = cls(math.log((n_true + 1) / (n_all - n_true + 1)))
            while (
                len(model.trees) < params.n_trees
                and (tree := _grow_tree(counts_df, feature_cols, model, params)).splits
            ):
                model = cls(model.base, (*model.trees, tree))
        return model

    def probability(self) -> Column:
        log_odds = " + ".join(
            [f"{self.base:.9f}D", *(tree.sql(tree.values) for tree in self.trees)]
        )
        return expr(f"1 / (1 + exp(-({log_odds})))")


def _grow_tree(
    counts_df: DataFrame,
    feature_cols: Sequence[str],
    model: BoostedTrees,
    params: BoostingParams,
) -> Tree:
    predicted = col("predicted")
    gradient = F.sum(col("n_all") * predicted - col("n_true")).alias("gradient")
    hessian = F.sum(col("n_all") * predicted * (1 - predicted)).alias("curvature")
    counts_df = counts_df.withColumn("predicted", model.probability())
    tree = Tree()
    leaves = [1]
    for _ in range(params.depth):
        assigned_df = counts_df.withColumn("node", expr(tree.sql())).filter(
            col("node").isin(leaves)
        )
        bins_df = assigned_df.select(
            "*", posexplode(array(*feature_cols)).alias("feature", "bin")
        )
        histograms = defaultdict(list)
        for row in sorted(
            bins_df.groupBy("node", "feature", "bin").agg(gradient, hessian).collect()
        ):
            histograms[row["node"], row["feature"]].append(row)

        best_gains = {}
        for (node, feature_idx), histogram in histograms.items():
            for gain, threshold, leaf_values in _candidate_splits(histogram, params):
                if gain > best_gains.get(node, params.min_gain):
                    best_gains[node], tree.splits[node] = gain, (
                        feature_cols[feature_idx],
                        threshold,
                    )
                    tree.values[2 * node], tree.values[2 * node + 1] = leaf_values
        leaves = [child for node in best_gains for child in (2 * node, 2 * node + 1)]
        if not leaves:
            break
    return tree


def _candidate_splits(
    histogram: list[Row], params: BoostingParams
) -> Iterable[tuple[float, int, list[float]]]:
    """Yield the gain, threshold and two leaf values for each candidate split of a histogram.

    Thresholds lie midway between adjacent non-empty bins, so an unseen value follows the nearer bin. Gains
    are rounded so that Spark's floating-point summation order does not affect tie-breaking.
    """
    gradient = sum(row["gradient"] for row in histogram)
    hessian = sum(row["curvature"] for row in histogram)
    left_gradient = left_hessian = 0.0
    for row, next_row in pairwise(histogram):
        left_gradient = left_gradient + row["gradient"]
        left_hessian = left_hessian + row["curvature"]
        child_stats = [
            (left_gradient, left_hessian),
            (gradient - left_gradient, hessian - left_hessian),
        ]
        gain = sum(
            g * g / (h + params.ridge) for g, h in child_stats
        ) - gradient * gradient / (hessian + params.ridge)
        threshold = (row["bin"] + next_row["bin"]) // 2
        yield float(f"{gain:.7g}"), threshold, [
            -params.learning_rate * g / (h + params.ridge) for g, h in child_stats
        ]
