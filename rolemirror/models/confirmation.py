"""Predict which candidate matches will be confirmed, using past manual reviews as labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    contains,
    levenshtein,
    lit,
    lower,
    mask,
    regexp_extract,
    substring_index,
    upper,
    when,
)

from rolemirror.config import SyncConfig
from rolemirror.functions.people import has_main_suffix
from rolemirror.functions.text import remove_suffix, concat_or_null, normalize_letters
from rolemirror.operators.ranking import rank_descending
from rolemirror.operators.rows import union_all
from rolemirror.runtime.workspace import materialize

_NUM_FEATURES = 1 << 12
_MAX_EDIT_DISTANCE = 3
# Round scores to this many decimals so that floating-point summation order doesn't affect them.
_DECIMALS = 4


def _compare_strings(left_col: str, right_col: str) -> Column:
    """Encode the bounded edit distance of two strings and whether one contains the other."""
    is_substring = contains(left_col, right_col) | contains(right_col, left_col)
    return concat_ws(
        " ", levenshtein(left_col, right_col, _MAX_EDIT_DISTANCE), is_substring
    )


def _id_format(id_col: str) -> Column:
    return mask(id_col, lit("A"), lit("A"), lit("9"))


def _add_comparison_features(
    pairs: DataFrame, config: SyncConfig
) -> tuple[DataFrame, list[str]]:
    """Return the pairs with categorical comparison features added, and the feature names."""
    fullname = lower("fullname")
    suffix = config.contractor_suffix.lower()
    email = lower(coalesce("email", "username"))
    mailbox = substring_index(email, "@", 1)
    domain = regexp_extract(email, r"@([^_\s]*)", 1)
    normalized_names = {
        "_person": normalize_letters(remove_suffix(fullname, suffix)),
        "_account": normalize_letters(concat_ws("", "first_name", "last_name")),
        "_mailbox": normalize_letters(mailbox),
    }
    id_match_type = (
        when(upper("employee_id") == upper("user_id"), "own user id")
        .when(_id_format("employee_id") == _id_format("user_id"), "other user id")
        .otherwise("no user id")
    )
    features = {
        "_by_id": id_match_type,
        "_by_name": _compare_strings("_person", "_account"),
        "_by_mailbox": _compare_strings("_person", "_mailbox"),
        # A digit in the mailbox implies a shared name, which matters less if the id is conclusive.
        "_by_numbering": concat_ws(" ", mailbox.rlike("[0-9]"), id_match_type),
        # Contractors have their own id format and email domains.
        "_by_id_kind": concat_or_null(
            " ", regexp_extract(upper("user_id"), "^[A-Z]?", 0), domain
        ),
        "_by_contract": concat_ws(" ", fullname.endswith(suffix), domain),
        "_by_suffix": has_main_suffix(config),
    }
    return pairs.withColumns(normalized_names).withColumns(features), list(features)


@dataclass(frozen=True)
class ConfirmationModel:
    """A logistic regression on name, id and email comparison features of person-account pairs.

    Pairs have the person's ``user_id`` and ``fullname``, and the account's ``username``, ``email``,
    ``first_name``, ``last_name`` and ``employee_id``. Any of them may be null.
    """

    pipeline: PipelineModel
    config: SyncConfig

    @classmethod
    def train(cls, reviews: DataFrame, config: SyncConfig) -> ConfirmationModel:
        """Fit the model to the pairs with a non-null ``confirmed`` label.

        Reviews are scanned once and aggregated into counts per feature combination and label, which
        the optimizer iterates over. A pseudocount of 0.5 per class ensures there is always a fit.
        """
        labeled, feature_cols = _add_comparison_features(
            reviews.filter("confirmed IS NOT NULL"), config
        )
        counts = labeled.groupBy(
            *feature_cols, col("confirmed").cast("double").alias("label")
        ).agg(F.sum(lit(1.0)).alias("weight"))
        prior = reviews.sparkSession.range(2).selectExpr(
            "double(id) AS label", "0.5D AS weight"
        )
        stages = [
            FeatureHasher(
                inputCols=feature_cols, outputCol="_features", numFeatures=_NUM_FEATURES
            ),
            LogisticRegression(
                featuresCol="_features",
                weightCol="weight",
                probabilityCol="_chances",
                regParam=0.002,
                standardization=False,
                tol=1e-4,
            ),
        ]
        training_data = materialize(
            union_all([counts, prior]).hint("rebalance"), "evidence"
        )
        return cls(Pipeline(stages=stages).fit(training_data), config)

    @classmethod
    def load(cls, path: str, config: SyncConfig) -> ConfirmationModel:
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(path), config)

    def save(self, path: str) -> None:
        """Save the model to the directory ``path``, which must not exist yet."""
        self.pipeline.save(path)

    def score(self, pairs: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add each pair's estimated match probability as ``output_col``."""
        scored = self.pipeline.transform(
            _add_comparison_features(pairs, self.config)[0]
        )
        probability = F.round(vector_to_array(col("_chances"))[1], _DECIMALS)
        return scored.select(*pairs.columns, probability.alias(output_col))

    def rank(self, candidates: DataFrame) -> DataFrame:
        """Rank each person's candidates by descending score, then descending ``line_no``."""
        scored = self.score(candidates, "score").select(
            "user_id", "line_no", "username", "score"
        )
        ranked = rank_descending(
            materialize(scored, "scores"),
            "user_id",
            "score",
            "line_no",
            "candidate_rank",
        )
        return ranked.withColumn("candidate_rank", col("candidate_rank").cast("int"))


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Evaluate ``probability`` against the ``confirmed`` labels. Undefined metrics are None."""
    labeled = predictions.selectExpr(
        "probability", "double(confirmed) AS label"
    ).dropna()
    count, positive_rate, accuracy = labeled.selectExpr(
        "count(*)", "avg(label)", "avg(if(probability >= 0.5, label, 1 - label))"
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    auc = evaluator.evaluate(labeled) if count and 0 < positive_rate < 1 else None
    return {"decided": count, "accuracy": accuracy, "area_under_roc": auc}
