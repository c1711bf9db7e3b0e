"""Binary classifier shared by the churn and abuse models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_probability_expr(
    examples: DataFrame,
    features: Sequence[Column],
    label_col: str,
    reg_param: float = 0.01,
) -> Column:
    """Fit a logistic regression and return its probability as an expression over `features`.

    The objective has a unique optimum, so the fit does not depend on partitioning. If either class
    has no examples, the expression is the smoothed base rate.
    """
    total, positives = examples.agg(
        F.count("*"), F.count_if(F.col(label_col) == 1)
    ).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))

    training = examples.select(
        array_to_vector(F.array(*features).cast("array<double>")).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=reg_param, maxIter=50, tol=1e-4).fit(training)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
