"""Queries that train models on the revision history.

Each logs a model evaluation report and saves it to ``run_folder`` (a scratch directory by default).
"""

from pyspark.sql import DataFrame, SparkSession

from revloom.plans import training
from revloom.queries.common import create_output_folder
from revloom.sources.tables import read_revisions, read_table


def classify_bots(
    spark: SparkSession, data_dir: str, run_folder: str | None = None
) -> DataFrame:
    """Predict the probability that each contributor is a bot."""
    output_dir = run_folder or create_output_folder(spark, "bots")
    labels_df = read_table(spark, data_dir, "contributor_labels")
    return training.classify_bots(
        read_revisions(spark, data_dir), labels_df, output_dir
    )


def predict_contributor_return(
    spark: SparkSession, data_dir: str, year: int = 2014, run_folder: str | None = None
) -> DataFrame:
    """Predict the probability that each contributor active in ``year`` edits the next year."""
    output_dir = run_folder or create_output_folder(spark, "returns")
    return training.predict_contributor_return(
        read_revisions(spark, data_dir), year, output_dir
    )


def forecast_article_revisions(
    spark: SparkSession, data_dir: str, year: int = 2014, run_folder: str | None = None
) -> DataFrame:
    """Forecast each article's revision count for the year after ``year``."""
    output_dir = run_folder or create_output_folder(spark, "forecasts")
    return training.forecast_article_revisions(
        read_revisions(spark, data_dir), year, output_dir
    )


def predict_reverted_edits(
    spark: SparkSession,
    data_dir: str,
    from_year: int = 2014,
    run_folder: str | None = None,
) -> DataFrame:
    """Predict the probability that each recent revision is reverted by the next edit."""
    output_dir = run_folder or create_output_folder(spark, "reverts")
    return training.predict_reverted_edits(
        read_revisions(spark, data_dir), from_year, output_dir
    )


def cluster_contributors(
    spark: SparkSession, data_dir: str, n_types: int = 5, run_folder: str | None = None
) -> DataFrame:
    """Cluster contributors by the volume, breadth and duration of their editing activity."""
    output_dir = run_folder or create_output_folder(spark, "types")
    return training.cluster_contributors(
        read_revisions(spark, data_dir), output_dir, n_types
    )


def recommend_articles(
    spark: SparkSession, data_dir: str, year: int = 2014, run_folder: str | None = None
) -> DataFrame:
    """Recommend ten new articles to each established contributor as of the start of ``year``."""
    output_dir = run_folder or create_output_folder(spark, "suggestions")
    return training.recommend_articles(
        read_revisions(spark, data_dir), year, output_dir
    )
