"""Logistic regression with out-of-fold predictions for every training row."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from lapledger.functions.totals import coalesce_zero
from lapledger.operators.frames import union_all
from lapledger.parallel import run_concurrently
from lapledger.scratch import checkpoint, scratch_table

FOLDS = 4

_HASH_BUCKETS = 4096
# The precision of a normal prior on each coefficient. It matters for rare categories only.
_PRIOR_PRECISION = 1.0
_PROBABILITY_FLOOR = 1e-6


@dataclass(frozen=True)
class CrossFitResult:
    """The result of :func:`cross_fit`.

    Attributes:
        model: The model trained on all examples.
        held_out: The examples, each with its out-of-fold ``probability``.
        quality: One row of metrics comparing out-of-fold log loss with a baseline that always
            predicts the positive rate.
    """

    model: PipelineModel
    held_out: DataFrame
    quality: DataFrame


def predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the positive-class ``probability``, clipped to lie strictly between 0 and 1."""
    probability = vector_to_array(col("probability"))[1]
    epsilon = lit(_PROBABILITY_FLOOR)
    clipped = least(greatest(probability, epsilon), 1 - epsilon)
    return model.transform(examples).select(
        *examples.columns, clipped.alias("probability")
    )


def _fit(
    weighted_examples: DataFrame, features: Sequence[str], num_examples: float
) -> PipelineModel:
    # One pseudo-example of weight 0.5 per class keeps the fit defined on single-class or empty data.
    pseudo_examples = weighted_examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"), lit(0.5).alias("weight")
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_PRECISION / (num_examples + 1),
        standardization=False,
        tol=1e-4,
    )
    hasher = FeatureHasher(
        inputCols=[*features], outputCol="features", numFeatures=_HASH_BUCKETS
    )
    return Pipeline(stages=[hasher, regression]).fit(
        union_all([weighted_examples, pseudo_examples])
    )


def _log_loss(label: Column, probability: Column) -> Column:
    return -(label * log(probability) + (1 - label) * log(1 - probability))


def _compute_metrics(predictions: DataFrame) -> DataFrame:
    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("weight")) / F.sum("weight")

    label = col("label")
    probability = col("probability")
    return predictions.agg(
        coalesce_zero(F.sum("weight")).alias("examples"),
        weighted_mean(label).alias("positive_share"),
        weighted_mean(probability).alias("mean_probability"),
        weighted_mean(_log_loss(label, probability)).alias("log_loss"),
        coalesce_zero(_log_loss(weighted_mean(label), weighted_mean(label))).alias(
            "baseline_log_loss"
        ),
    )


def cross_fit(
    examples: DataFrame,
    label: str,
    features: Sequence[str],
    group_column: str,
    folds: int = FOLDS,
) -> CrossFitResult:
    """Compute out-of-fold predictions, keeping each ``group_column`` value within a single fold.

    String features are categorical and numeric features are used as is; either may be null.
    Examples with the same fold, features and label are first aggregated into one weighted row, so
    training and scoring run on the distinct combinations and the full table is only scanned.
    """
    fold = col("fold")
    with_folds = scratch_table(
        examples.withColumn("fold", pmod(xxhash64(group_column), lit(folds)))
    )
    weighted_examples = checkpoint(
        with_folds.groupBy(
            fold, *features, col(label).cast("double").alias("label")
        ).agg(count("*").alias("weight"))
    )
    fold_sizes = dict(
        weighted_examples.groupBy(fold).sum("weight").collect()
    )  # one row per fold

    def fit_excluding_fold(fold_id: int | None) -> PipelineModel:
        training_set = weighted_examples.filter(~fold.eqNullSafe(fold_id))
        return _fit(
            training_set,
            features,
            sum(fold_sizes.values()) - fold_sizes.get(fold_id, 0),
        )

    *fold_models, final_model = run_concurrently(
        examples.sparkSession, fit_excluding_fold, [*range(folds), None]
    )
    predictions = checkpoint(
        union_all(
            predict(model, weighted_examples.filter(fold == n))
            for n, model in enumerate(fold_models)
        )
    )
    join_key = struct(fold, *features)
    probabilities = scratch_table(
        predictions.select(fold, *features, "probability").distinct()
    )
    held_out = with_folds.withColumn("cell", join_key).join(
        probabilities.select(join_key.alias("cell"), "probability"), "cell"
    )
    return CrossFitResult(
        final_model, held_out.drop("cell", "fold"), _compute_metrics(predictions)
    )
