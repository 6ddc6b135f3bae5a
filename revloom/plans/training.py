"""Jobs that train a model, generate predictions and report evaluation metrics.

Each job takes a new ``run_folder``, logs its report and writes it there as ``report.json``.
"""

import json
import logging

from pyspark.sql import DataFrame

from revloom.models import bots, contributor_types, next_year, reverted_edits
from revloom.models.recommendations import Recommender
from revloom.sources.folders import Folder
from revloom.sources.scratch import snapshot

REPORT_FILE = "report.json"

log = logging.getLogger(__name__)


def classify_bots(
    revisions: DataFrame, labels: DataFrame, run_folder: str
) -> DataFrame:
    """Train a bot classifier, score all contributors and evaluate on held-out labels.

    The model is saved to ``<run_folder>/model``.
    """
    features = snapshot(bots.build_editing_features(revisions), "habits").rows
    model_path = f"{run_folder}/model"
    bots.train(features, labels, model_path)
    scores = bots.score(features, model_path)
    return _write_report(scores, bots.evaluate(scores, labels), run_folder)


def predict_contributor_return(
    revisions: DataFrame, year: int, run_folder: str
) -> DataFrame:
    """Predict which contributors active in ``year`` will return, and evaluate on the next year."""
    scores = next_year.predict_return(revisions, year)
    return _write_report(
        scores, next_year.evaluate_return(scores, revisions, year), run_folder
    )


def forecast_article_revisions(
    revisions: DataFrame, year: int, run_folder: str
) -> DataFrame:
    """Forecast each article's revision count for ``year + 1`` and evaluate the forecasts."""
    forecasts = next_year.forecast_revisions(revisions, year)
    return _write_report(
        forecasts, next_year.evaluate_forecast(forecasts, revisions, year), run_folder
    )


def predict_reverted_edits(
    revisions: DataFrame, from_year: int, run_folder: str
) -> DataFrame:
    """Score the revert risk of revisions from ``from_year`` onward and evaluate the scores."""
    scores = reverted_edits.predict_reverts(revisions, from_year)
    return _write_report(
        scores.drop("undone"), reverted_edits.evaluate(scores), run_folder
    )


def cluster_contributors(
    revisions: DataFrame, run_folder: str, n_clusters: int = 5
) -> DataFrame:
    """Cluster contributors and report each cluster's mean and size."""
    clustered = contributor_types.cluster_contributors(revisions, n_clusters)
    clusters = sorted(contributor_types.describe_clusters(clustered).collect())
    return _write_report(
        clustered, {"clusters": [row.asDict() for row in clusters]}, run_folder
    )


def recommend_articles(
    revisions: DataFrame, year: int, run_folder: str, k: int = 10
) -> DataFrame:
    """Recommend articles as of the start of ``year`` and evaluate against subsequent edits."""
    recommender = Recommender(revisions, year)
    recommendations = snapshot(recommender.suggest(k), "suggestions").rows
    return _write_report(
        recommendations, recommender.evaluate(recommendations, k), run_folder
    )


def _write_report(result: DataFrame, report: dict, run_folder: str) -> DataFrame:
    log.info("report for %s: %s", run_folder, report)
    Folder(result.sparkSession, run_folder).publish_text(
        REPORT_FILE, json.dumps(report, indent=2)
    )
    return result
