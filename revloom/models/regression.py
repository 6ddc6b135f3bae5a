"""Train and evaluate the linear models shared by the prediction jobs.

Iteratively reweighted least squares needs only a few passes over the data and does no sampling, so
the same training data yields the same model regardless of partitioning.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, floor, lit

# Evaluation metrics by name. None means the metric is undefined.
Metrics = dict[str, float | int | None]

# Number of score bins used to compute the area under the ROC curve.
_SCORE_BINS = 100_000


def fit(
    train_df: DataFrame, feature_cols: Sequence[str], family: str, penalty: float = 1e-3
) -> PipelineModel:
    """Fit a ridge regression on ``label``: logistic for ``"binomial"``, linear for ``"gaussian"``.

    The model writes its output to ``prediction``.
    """
    # One all-zero example per label acts as a prior, so that a model can be fitted on any input.
    prior = train_df.sparkSession.range(2, numPartitions=1).select(
        *(lit(0.0).alias(name) for name in feature_cols), col("id").alias("label")
    )
    numeric = train_df.select(
        *(col(name).cast("double") for name in [*feature_cols, "label"])
    )
    # Aggregate examples with identical features into one weighted row with their mean label.
    # Persist the vectors so they are assembled once rather than on every iteration.
    grouped = numeric.unionByName(prior).groupBy(*feature_cols)
    grouped = grouped.agg(avg("label").alias("label"), count("*").alias("count"))
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    weighted = (
        assembler.transform(grouped).select("features", "label", "count").persist()
    )
    estimator = GeneralizedLinearRegression(
        family=family, regParam=penalty, tol=1e-3, weightCol="count"
    )
    try:
        return PipelineModel([assembler, estimator.fit(weighted)])
    finally:
        weighted.unpersist()


def evaluate_ranking(scored: DataFrame, label: Column) -> Metrics:
    """Compute the area under the ROC curve of ``score`` (0 to 1) against a boolean label."""
    bins = (
        scored.groupBy(floor(col("score") * _SCORE_BINS))
        .agg(count_if(label), count_if(~label))
        .collect()
    )
    n_positive = 0
    n_negative = 0
    concordant_pairs = 0.0
    for _, positives, negatives in sorted(bins):
        concordant_pairs += positives * (n_negative + negatives / 2)
        n_positive += positives
        n_negative += negatives
    n_pairs = n_positive * n_negative
    auc = concordant_pairs / n_pairs if n_pairs else None
    return {"auc": auc, "n_positive": n_positive, "n_negative": n_negative}
