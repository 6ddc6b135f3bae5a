"""Classify contributors as bots or humans by editing behaviour, using hand-labelled accounts."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, log

from revloom.functions.instants import DAY, period_index
from revloom.models.regression import Metrics, fit, evaluate_ranking
from revloom.operators.filters import filter_attributed

_BURST_SECONDS = 300


def build_editing_features(revisions: DataFrame) -> DataFrame:
    """Build one feature row per contributor. The contributor name is not used as a feature."""
    bursts = (
        filter_attributed(revisions)
        .groupBy(
            "contributor",
            period_index("ts", DAY).alias("day"),
            period_index("ts", _BURST_SECONDS),
        )
        .agg(
            F.count("*").alias("n"),
            count_if("minor").alias("n_minor"),
            F.count("summary").alias("n_summaries"),
            (F.min("aid") < F.max("aid")).alias("roams"),
        )
    )
    n_revisions, n_bursts = F.sum("n"), F.count("*")

    def smoothed_ratio(count: Column, total: Column) -> Column:
        return (count + 0.5) / (total + 1)

    return bursts.groupBy("contributor").agg(
        log(n_revisions).alias("volume"),
        log(n_revisions / count_distinct("day")).alias("daily_pace"),
        log(n_revisions / n_bursts).alias("spurt_pace"),
        log(F.max("n")).alias("peak_pace"),
        smoothed_ratio(count_if("roams"), n_bursts).alias("roaming_share"),
        smoothed_ratio(F.sum("n_minor"), n_revisions).alias("minor_share"),
        smoothed_ratio(F.sum("n_summaries"), n_revisions).alias("summary_share"),
    )


def train(features: DataFrame, labels: DataFrame, model_path: str) -> None:
    """Train on the non-null labels that are not held out, and save the model to a new path."""
    train_labels = labels.filter(~col("held_out") & col("is_bot").isNotNull())
    train_df = features.join(
        train_labels.withColumnRenamed("is_bot", "label"), "contributor"
    )
    feature_cols = [name for name in features.columns if name != "contributor"]
    fit(train_df, feature_cols, "binomial").save(model_path)


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Load a saved model and return each contributor's bot probability as ``score``."""
    scored = PipelineModel.load(model_path).transform(features)
    return scored.select("contributor", col("prediction").alias("score"))


def evaluate(scores: DataFrame, labels: DataFrame) -> Metrics:
    """Compute the ROC AUC of the bot scores against the held-out labels."""
    held_out = labels.filter(col("held_out") & col("is_bot").isNotNull())
    return evaluate_ranking(scores.join(held_out, "contributor"), col("is_bot"))
