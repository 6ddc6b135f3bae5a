"""Predict next year's contributor retention and revision count per article.

Both models map year-end features to the following year's outcome, and train on all years before
the target year. No data from the target year onwards is read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    make_date,
    month,
    sequence,
    when,
)

from revloom.functions.expressions import null_to_zero
from revloom.functions.fields import is_ip_address
from revloom.functions.instants import in_year, month_bitmask, utc_date, year_start
from revloom.models.regression import Metrics, fit, evaluate_ranking
from revloom.operators.filters import filter_attributed, with_year
from revloom.skew.joins import HotKeys
from revloom.sources.scratch import snapshot


def predict_return(revisions: DataFrame, year: int) -> DataFrame:
    """Return the revision count and retention probability of each contributor in ``year``."""
    history = _build_yearly_features(
        filter_attributed(revisions), "contributor", year
    ).filter("n_last_year > 0")
    is_retained = col("n_next_year") > 0
    is_anonymous = is_ip_address("contributor").cast("double")
    return _fit_predict(
        history, year, is_retained, "binomial", anonymous=is_anonymous
    ).select(
        "contributor",
        col("n_last_year").alias("n_revisions"),
        col("prediction").alias("score"),
    )


def evaluate_return(scores: DataFrame, revisions: DataFrame, year: int) -> Metrics:
    """Compute the ROC AUC of the scores for ``year`` against activity in the following year."""
    with_actuals = _with_outcome(scores, revisions, "contributor", year + 1)
    return evaluate_ranking(with_actuals, col("actual") > 0)


def forecast_revisions(revisions: DataFrame, year: int) -> DataFrame:
    """Return each existing article's revision count in ``year`` and a ``forecast`` for the next."""
    history = _build_yearly_features(revisions, "aid", year)
    predictions = _fit_predict(history, year, log1p("n_next_year"), "gaussian")
    forecast = expm1(greatest("prediction", lit(0.0)))
    return predictions.select("aid", "n_last_year", forecast.alias("forecast"))


def evaluate_forecast(forecasts: DataFrame, revisions: DataFrame, year: int) -> Metrics:
    """Compute the mean squared log error of the forecast and of last year's count as a baseline."""

    def msle(prediction_col: str) -> Column:
        return avg((log1p(prediction_col) - log1p("actual")) ** 2)

    metrics = _with_outcome(forecasts, revisions, "aid", year + 1).agg(
        msle("forecast").alias("error"),
        msle("n_last_year").alias("error_of_repeating"),
        count("*").alias("n_articles"),
    )
    return metrics.first().asDict()


def _build_yearly_features(revisions: DataFrame, key: str, last_year: int) -> DataFrame:
    """Build features per key as of each year end, with the following year's revision count."""
    history = revisions.filter(col("ts") < year_start(last_year + 1))
    return HotKeys(history, [key]).apply(
        history, lambda df: _aggregate_history(df, key, last_year)
    )


def _aggregate_history(revisions: DataFrame, key: str, last_year: int) -> DataFrame:
    day = utc_date("ts")
    yearly = (
        with_year(revisions)
        .groupBy(key, "year")
        .agg(
            count_distinct("rid").alias("n"),
            bit_count(month_bitmask(month(day))).alias("months"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
    # Each year supplies the label for the previous year, and features for itself and later years.
    exploded = yearly.withColumn(
        "as_of", explode(sequence(col("year") - 1, lit(last_year)))
    )
    years_ago = col("as_of") - col("year")
    is_past = years_ago >= 0
    year_end = make_date(col("as_of") + 1, lit(1), lit(1))

    def sum_if(column: str, condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, col(column))))

    return (
        exploded.groupBy(key, "as_of")
        .agg(
            sum_if("n", years_ago == -1).alias("n_next_year"),
            sum_if("n", years_ago == 0).alias("n_last_year"),
            sum_if("n", is_past).alias("n_ever"),
            sum_if("months", years_ago == 0).alias("months_last_year"),
            sum_if("months", years_ago == 1).alias("months_year_before"),
            sum_if("months", years_ago.between(0, 3)).alias("months_lately"),
            sum_if("months", is_past).alias("months_ever"),
            datediff(year_end, F.min("first_day")).alias("age_days"),
            datediff(year_end, F.max(when(is_past, col("last_day")))).alias(
                "idle_days"
            ),
        )
        .filter("n_ever > 0")
    )


def _fit_predict(
    history: DataFrame, year: int, label: Column, family: str, **extra_features: Column
) -> DataFrame:
    age_years = col("age_days") / 365 + 0.5
    count_cols = ["n_last_year", "n_ever", "age_days", "idle_days"]
    count_cols += [name for name in history.columns if name.startswith("months_")]
    features = {f"log_{name}": log1p(name) for name in count_cols} | {
        "revision_rate": log1p(col("n_ever") / age_years),
        "month_rate": log1p(col("months_ever") / age_years),
        "active_span": log1p(col("age_days") - col("idle_days")),
        **extra_features,
    }
    features_df = snapshot(history, "track-records").rows.withColumns(features)
    train_df = features_df.filter(col("as_of") < year).withColumn("label", label)
    return fit(train_df, list(features), family).transform(
        features_df.filter(col("as_of") == year)
    )


def _with_outcome(
    predictions: DataFrame, revisions: DataFrame, key: str, year: int
) -> DataFrame:
    year_revisions = revisions.filter(in_year("ts", year))
    actuals = year_revisions.groupBy(key).agg(count_distinct("rid").alias("actual"))
    return predictions.join(actuals, key, "left").fillna(0, ["actual"])
