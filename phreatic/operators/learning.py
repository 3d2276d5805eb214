"""Model fitting operators: per-row fits, leave-one-out classification and k-means clustering."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phreatic.operators.skew import skew_safe_join
from phreatic.session import run_concurrently

_CELL_WIDTHS = (0.05, 0.1, 0.2, 0.4, 0.8, 1.6)
_SHIFTS_PER_WIDTH = 2
_VOTE_SCALE = 1_000_000


def fit_per_row(
    df: DataFrame, fit_fn: Callable[..., tuple], input_cols: Sequence[str], schema: str
) -> DataFrame:
    """Apply ``fit_fn`` to the ``input_cols`` of each row and add the results as the columns in ``schema``."""
    output_cols = StructType.fromDDL(schema).names

    @F.pandas_udf(schema)
    def fit_batch(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [fit_fn(*row) for row in zip(*columns)], columns=output_cols
        )

    return df.withColumn("fitted", fit_batch(*input_cols)).select(
        *df.columns, "fitted.*"
    )


def predict_leave_one_out(
    df: DataFrame, key_col: str, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Predict each row's label from the labels of other rows with similar features.

    Rows are binned into shifted grids of several widths over the first feature, the first two, and so on,
    plus one global cell. Each of a row's cells votes for its most frequent label, with a weight that grows
    with the cell's purity and size. The model consists only of counts, so excluding a row's own label is an
    exact subtraction and the result is independent of partitioning. Features should be on a logarithmic or
    comparable scale.

    Returns ``key_col``, ``prediction`` and ``confidence`` (the predicted label's share of the votes). A row
    gets no prediction if no other row is labeled.
    """
    grids = ["array(-1L)"]
    for n_features in range(1, len(feature_cols) + 1):
        for width in _CELL_WIDTHS:
            for shift in range(_SHIFTS_PER_WIDTH):
                bin_exprs = (
                    f"floor({name} / {width}D + {shift / _SHIFTS_PER_WIDTH}D)"
                    for name in feature_cols[:n_features]
                )
                grids.append(f"array({len(grids)}, {', '.join(bin_exprs)})")
    binned = df.selectExpr(
        key_col, f"{label_col} AS own", f"explode(array({', '.join(grids)})) AS cell"
    )

    # After excluding a row's own label, the most frequent label is always one of the cell's top two. Force
    # sort-merge for both joins: the planner ignores the explode when estimating size and would broadcast.
    label_counts = (
        binned.where("own IS NOT NULL")
        .groupBy("cell", F.col("own").alias("label"))
        .count()
    )
    rank_key = F.struct("count", "label")
    top_labels = label_counts.groupBy("cell").agg(
        F.sum("count").alias("size"), F.max(rank_key).alias("first")
    )
    cell_stats = (
        skew_safe_join(label_counts.hint("merge"), top_labels, ["cell"], "inner")
        .groupBy("cell", "size", "first")
        .agg(F.max(F.when(rank_key != F.col("first"), rank_key)).alias("second"))
    )
    candidate_exprs = (
        f"struct({rank}.count - int({rank}.label <=> own) AS count, {rank}.label AS label)"
        for rank in ("first", "second")
    )
    purity = F.expr("vote.count / (size - int(own IS NOT NULL) + 1)")
    return (
        skew_safe_join(binned.hint("merge"), cell_stats, ["cell"], "inner")
        .withColumn("vote", F.greatest(*map(F.expr, candidate_exprs)))
        .where("vote.count > 0")
        .groupBy(key_col, "vote.label")
        .agg(F.sum(F.ceil(_VOTE_SCALE * purity**4)).alias("weight"))
        .groupBy(key_col)
        .agg(
            F.max(F.struct("weight", "label"))["label"].alias("prediction"),
            (F.max("weight") / F.sum("weight")).alias("confidence"),
        )
    )


def assign_clusters(
    df: DataFrame, vector_col: str, k: int, n_starts: int = 8
) -> DataFrame:
    """Run k-means on an array column and add each row's ``cluster_id`` and ``distance`` to its centroid.

    Keeps the best of ``n_starts`` runs, since a single run may converge to a poor local optimum. Fewer than ``k``
    distinct vectors yield fewer clusters. The input is read once per run, so stage it first.
    """
    distinct_vectors = sorted(
        row[vector_col] for row in df.select(vector_col).distinct().take(k + 1)
    )
    if len(distinct_vectors) <= k:
        position = F.array_position(
            F.lit(distinct_vectors).cast("array<array<double>>"), F.col(vector_col)
        )
        return df.withColumns(
            {"cluster_id": (position - 1).cast("int"), "distance": F.lit(0.0)}
        )
    points = df.withColumn("features", array_to_vector(F.col(vector_col)))

    def train(seed: int) -> KMeansModel:
        return KMeans(
            k=k,
            seed=seed,
            predictionCol="cluster_id",
            initSteps=k + 1,
            maxIter=500,
            tol=1e-7,
        ).fit(points)

    models = run_concurrently(
        df.sparkSession, *(partial(train, seed) for seed in range(n_starts))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroid = F.lit([centroid.tolist() for centroid in best_model.clusterCenters()])[
        F.col("cluster_id")
    ]
    squared_diffs = F.zip_with(vector_col, centroid, lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return (
        best_model.transform(points).drop("features").withColumn("distance", distance)
    )
