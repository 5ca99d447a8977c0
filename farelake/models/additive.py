"""Ridge regression on a few numeric and categorical features, fitted with one aggregation.

With one-hot encoding, the normal equations consist of counts and sums per pair of categorical
features. Spark computes these in a single pass without building a feature vector per row, and the
result size is bounded by the number of levels. The fitted model is a plain column expression.

Effects for high-cardinality columns, such as ids, are fitted afterwards and returned as DataFrames.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate, combinations, combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from farelake.operators.keyed import broadcast_if_small
from farelake.sources.scratch import materialize

# Keeps the system non-singular when a numeric feature is constant, with negligible shrinkage.
_NUMBER_PENALTY = 1e-3
_BACKFITTING_PASSES = 3


def fit_additive(
    train_df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    cardinalities: Mapping[str, int],
    prior_rows: float,
) -> Column | None:
    """Fit a ridge regression for ``label_col`` and return its prediction expression.

    The model has an intercept, a slope per numeric feature and an effect per categorical level.
    ``cardinalities`` maps at least two zero-indexed categorical columns to their number of levels.
    No value may be null. Each effect is shrunk towards 0 by ``prior_rows`` pseudo-observations, so
    a rare or unseen level predicts the average. Returns None if ``train_df`` is empty.
    """
    # The constant column fits the intercept, and the label is appended as the last variable.
    variables = [lit(1.0), *map(col, numeric_cols), col(label_col)]
    sums = _sum_products_by_level_pair(train_df, variables, list(cardinalities))
    if sums.empty:
        return None

    offsets = dict(
        zip(cardinalities, accumulate(cardinalities.values(), initial=len(variables)))
    )
    gram = _build_gram_matrix(
        sums, len(variables), offsets, sum(cardinalities.values())
    )
    label_idx = len(variables) - 1
    feature_idx = np.delete(np.arange(len(gram)), label_idx)
    penalties = [
        0.0,
        *[_NUMBER_PENALTY] * len(numeric_cols),
        *[prior_rows] * sum(cardinalities.values()),
    ]
    weights = np.zeros(len(gram))
    weights[feature_idx] = np.linalg.solve(
        gram[np.ix_(feature_idx, feature_idx)] + np.diag(penalties),
        gram[feature_idx, label_idx],
    )

    linear_terms = [
        variable * float(weight) for variable, weight in zip(variables[:-1], weights)
    ]
    effects = [
        get(lit(weights[offsets[name] : offsets[name] + num_levels]), name)
        for name, num_levels in cardinalities.items()
    ]
    return reduce(operator.add, linear_terms + effects)


def fit_id_effects(
    train_df: DataFrame, residual: Column, id_cols: Sequence[str], prior_rows: float
) -> dict[str, DataFrame]:
    """For each id column, fit the ``<name>_effect`` of every id, including null, on ``residual``.

    Residuals are aggregated once per combination of ids. Backfitting then fits each column in turn
    to the partial residuals of those aggregates. Effects are shrunk as in :func:`fit_additive`.
    """
    effect_cols = {name: f"{name}_effect" for name in id_cols}
    aggregates = (
        train_df.groupBy(*id_cols)
        .agg(count("*").alias("rows"), F.sum(residual).alias("total"))
        .withColumns(dict.fromkeys(effect_cols.values(), lit(0.0)))
    )
    for name in [*id_cols] * _BACKFITTING_PASSES:
        other_effects = sum(
            col(effect_cols[other]) for other in id_cols if other != name
        )
        id_window = Window.partitionBy(name)
        partial_residual = F.sum(col("total") - col("rows") * other_effects).over(
            id_window
        )
        aggregates = aggregates.withColumn(
            effect_cols[name],
            partial_residual / (F.sum("rows").over(id_window) + prior_rows),
        )
    fitted = materialize(aggregates, "id-effects")
    return {
        name: broadcast_if_small(
            fitted.frame.select(name, effect_col).distinct(), fitted.rows
        )
        for name, effect_col in effect_cols.items()
    }


def _sum_products_by_level_pair(
    train_df: DataFrame, variables: Sequence[Column], categorical_cols: Sequence[str]
) -> pd.DataFrame:
    """Sum variable i times variable j into column ``i_j`` for each pair of levels.

    Categorical columns outside a row's grouping set are null.
    """
    product_sums = [
        F.sum(variables[i] * variables[j]).alias(f"{i}_{j}")
        for i, j in combinations_with_replacement(range(len(variables)), 2)
    ]
    pairs = [list(pair) for pair in combinations(categorical_cols, 2)]
    return (
        train_df.groupingSets(pairs, *categorical_cols)
        .agg(*product_sums)
        .toArrow()
        .to_pandas()
    )


def _build_gram_matrix(
    sums: pd.DataFrame, num_variables: int, offsets: Mapping[str, int], num_levels: int
) -> np.ndarray:
    """Build the Gram matrix of all variables and one-hot indicators from the aggregated sums."""
    upper = np.zeros((num_variables + num_levels, num_variables + num_levels))

    def get_level_indices(table: pd.DataFrame, column: str) -> np.ndarray:
        return offsets[column] + table[column].to_numpy(int)

    crosstabs = {
        pair: sums.dropna(subset=list(pair)) for pair in combinations(offsets, 2)
    }
    for (col_a, col_b), table in crosstabs.items():
        upper[get_level_indices(table, col_a), get_level_indices(table, col_b)] = table[
            "0_0"
        ]

    # Each crosstab covers all rows, so any one that includes a column gives its marginal sums.
    for column in offsets:
        table = next(table for pair, table in crosstabs.items() if column in pair)
        level_indices = get_level_indices(table, column)
        np.add.at(upper, (level_indices, level_indices), table["0_0"].to_numpy())
        for i in range(num_variables):
            np.add.at(upper, (i, level_indices), table[f"0_{i}"].to_numpy())

    totals = next(iter(crosstabs.values())).sum()
    for i, j in combinations_with_replacement(range(num_variables), 2):
        upper[i, j] = totals[f"{i}_{j}"]
    return upper + np.triu(upper, 1).T
