"""Logistic regression shared by the binary classification models."""

import logging
from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
)

logger = logging.getLogger(__name__)

RIDGE_PENALTY = 0.01


def with_probability(
    test_df: DataFrame, train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Fit on `train_df` only, and add to `test_df` the predicted `probability` that the boolean `label_col` is true.

    Missing features are imputed with their training mean. If the training set has only one class or no varying
    features, the probability is the base rate (0.5 if it has no labels).
    Iteratively reweighted least squares (IRLS) needs far fewer passes over the data than gradient descent.
    """
    stat_exprs = (struct(avg(name), stddev_pop(name)) for name in feature_cols)
    base_rate, *feature_stats = train_df.agg(
        avg(col(label_col).cast("double")), *stat_exprs
    ).first()
    scaled_features = [
        coalesce((col(name) - mean) / stddev, lit(0.0))
        for name, (mean, stddev) in zip(feature_cols, feature_stats, strict=True)
        if stddev and stddev > 1e-9
    ]
    if base_rate in (None, 0, 1) or not scaled_features:
        return test_df.withColumn(
            "probability", lit(0.5 if base_rate is None else base_rate)
        )

    feature_vector = array_to_vector(array(*scaled_features))
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE_PENALTY, tol=1e-3, predictionCol="probability"
    )
    model = estimator.fit(
        train_df.select(
            feature_vector.alias("features"),
            col(label_col).cast("double").alias("label"),
        )
    )
    return model.transform(test_df.withColumn("features", feature_vector)).drop(
        "features"
    )


def report_quality(predictions: DataFrame, label_col: str) -> float | None:
    """Log and return the area under the ROC curve (AUC), or None unless both classes are present."""
    positive_count, row_count = predictions.agg(count_if(label_col), count("*")).first()
    auc = None
    if 0 < positive_count < row_count:
        eval_df = predictions.select(
            "probability", col(label_col).cast("double").alias("label")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            eval_df
        )
    logger.info(
        "%s: true for %d of %d held-out rows, area under the ROC curve %s",
        label_col,
        positive_count,
        row_count,
        auc,
    )
    return auc
