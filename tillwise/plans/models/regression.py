"""Generalized linear models, fitted by MLlib and applied as a column expression."""

from collections.abc import Sequence
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, exp, lit, zeroifnull

from tillwise.workspace import materialize

# The L2 penalty is _BASE_PENALTY + _PRIOR_STRENGTH / row count, so smaller training sets shrink
# the predictions more strongly towards the mean label.
_BASE_PENALTY = 1e-4
_PRIOR_STRENGTH = 20
# Floating-point sums vary in their last digits with task completion order. Rounding the
# coefficients well above that error keeps results reproducible.
_COEFFICIENT_DECIMALS = 5


def fit_glm(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: Literal["binomial", "poisson"],
) -> Column:
    """Fit a GLM and return an expression predicting ``label`` as a probability or a count.

    The expression applies to any DataFrame with the feature columns. Fitting uses iteratively
    reweighted least squares (IRLS), which needs only a few passes over the data.
    """
    train_df = materialize(
        df.select(
            array(*features).cast("array<double>").alias("values"),
            label.cast("double").alias("label"),
        )
    )
    feature_cols = [F.col("values")[i] for i in range(len(features))]
    row_count, label_sum, label_varies, *feature_varies = train_df.agg(
        count("*"),
        zeroifnull(F.sum("label")),
        *(F.min(col) < F.max(col) for col in (F.col("label"), *feature_cols)),
    ).first()
    nonconstant_indices = [i for i, varies in enumerate(feature_varies) if varies]
    if not label_varies or not nonconstant_indices:
        return lit((label_sum + 0.5) / (row_count + 1))

    vector = array_to_vector(array(*(feature_cols[i] for i in nonconstant_indices)))
    penalty = _BASE_PENALTY + _PRIOR_STRENGTH / row_count
    estimator = GeneralizedLinearRegression(family=family, regParam=penalty, tol=1e-3)
    model = estimator.fit(train_df.select(vector.alias("features"), "label"))
    score = lit(round(model.intercept, _COEFFICIENT_DECIMALS))
    for i, coefficient in zip(
        nonconstant_indices, model.coefficients.toArray().tolist(), strict=True
    ):
        score += features[i] * round(coefficient, _COEFFICIENT_DECIMALS)
    return 1 / (1 + exp(-score)) if family == "binomial" else exp(score)
