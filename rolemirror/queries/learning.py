"""Identity matching with machine learning models."""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rolemirror.models.confirmation import ConfirmationModel, evaluate_predictions
from rolemirror.models.linkage import link_records
from rolemirror.queries.common import (
    resolve_output_folder,
    get_report_folder,
    build_resolution,
)
from rolemirror.runtime.workspace import materialize
from rolemirror.sources.dataset import Dataset

logger = logging.getLogger(__name__)

# Reviews before this date form the training set; the rest form the holdout set.
CUTOFF = date(2025, 1, 1)


def match_confirmation_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train on the reviews before ``cutoff`` and score the matches reviewed on or after it.

    Saves the model and writes its path and holdout metrics to a JSON file alongside the reports.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    reviews = data["match_reviews"]
    is_train = col("reviewed_at") < cutoff
    model = ConfirmationModel.train(reviews.filter(is_train), data.config)
    model_folder = posixpath.join(folder, "models", f"confirmation-{uuid.uuid4().hex}")
    model.save(model_folder)

    scored = model.score(reviews.filter(~is_train)).select(
        "review_id", "probability", "confirmed"
    )
    scored = materialize(scored, "scores")
    summary_json = json.dumps(
        {"model": model_folder, **evaluate_predictions(scored)}, indent=2
    )
    get_report_folder(spark, folder).write_note("confirmation_model.json", summary_json)
    logger.info("confirmation model: %s", summary_json)
    return scored.selectExpr(
        "review_id", "probability", "probability >= 0.5 AS predicted"
    )


def rank_name_candidates(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank each unmatched person's candidate accounts by model score.

    Loads the model from ``model_dir`` if set, otherwise trains one on reviews before ``cutoff``.
    """
    resolution = build_resolution(spark, data_dir)
    if model_dir:
        model = ConfirmationModel.load(model_dir, resolution.config)
    else:
        train_df = resolution.extracts["match_reviews"].filter(
            col("reviewed_at") < cutoff
        )
        model = ConfirmationModel.train(train_df, resolution.config)
    return model.rank(resolution.search.candidates())


def unsupervised_record_linkage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link accounts to directory records without labels and report the learned field weights."""
    data = Dataset(spark, data_dir)
    links, model = link_records(data["staff_directory"], data["target_accounts"])
    weights_json = json.dumps(model.weights(), indent=2)
    get_report_folder(spark, output_dir).write_note(
        "linkage_weights.json", weights_json
    )
    return links
