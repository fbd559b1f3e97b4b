"""Logistic and ridge regression helpers built on MLlib.

Results are rounded to a precision far finer than their statistical error. This removes the
floating-point noise caused by summation order, so the same examples give identical predictions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDING_DIGITS = 6

# Adds a prediction column with the given name to a DataFrame.
Predictor = Callable[[DataFrame, str], DataFrame]

_MAX_INT32 = 2**31 - 1

# Each coefficient is shrunk toward 0 as if this many additional examples had shown no effect.
_PRIOR_PSEUDOCOUNT = 10


def fit_logistic(examples: DataFrame, numbers: Sequence[Column]) -> Column | None:
    """Fit a logistic regression on the numeric features in ``numbers``. Return the probability
    that ``label`` is true as a column, or ``None`` unless both classes are present."""
    if not examples.agg(F.bool_or("label") & ~F.bool_and("label")).first()[0]:
        return None
    train_df = examples.select(
        F.col("label").cast("double"),
        array_to_vector(F.array(*numbers)).alias("features"),
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=1e-4).fit(
        train_df
    )
    return 1 / (
        1 + F.exp(-_linear_predictor(model.intercept, model.coefficients, numbers))
    )


def fit_ridge(examples: DataFrame, numbers: Sequence[Column] = ()) -> Predictor:
    """Fit a ridge regression of ``label`` on ``traits`` and ``numbers``, weighted by ``weight``.

    Traits are multi-hot encoded as sparse vectors, and even rare ones get a coefficient. With too
    few examples or a constant label, the prediction is the mean label, or null with no examples.
    """
    label, weight = F.col("label"), F.col("weight")
    count, total_weight, mean, mean_square, label_varies = examples.agg(
        F.count("*"),
        F.sum(weight),
        F.sum(weight * label) / F.sum(weight),
        F.sum(weight * label * label) / F.sum(weight),
        F.min(label) < F.max(label),
    ).first()
    numeric_cols = {f"number_{i}": feature for i, feature in enumerate(numbers)}
    can_fit = count > _PRIOR_PSEUDOCOUNT and label_varies
    if can_fit:
        # Exclude traits shared by all examples, which would be collinear with the intercept.
        vectorizer = CountVectorizer(vocabSize=_MAX_INT32, maxDF=count - 1, binary=True)
        trait_encoder = (
            vectorizer.setInputCol("traits").setOutputCol("present").fit(examples)
        )
        input_cols = (
            ["present", *numeric_cols]
            if trait_encoder.vocabulary
            else list(numeric_cols)
        )
    if not can_fit or not input_cols:
        return lambda df, name: df.withColumn(
            name, F.round(F.lit(mean).cast("double"), ROUNDING_DIGITS)
        )

    def with_features(df: DataFrame) -> DataFrame:
        assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
        return assembler.transform(
            trait_encoder.transform(df.withColumns(numeric_cols))
        )

    # MLlib divides the penalty by the label's standard deviation and the loss by the total weight.
    reg_param = (
        _PRIOR_PSEUDOCOUNT * max(mean_square - mean**2, 0.0) ** 0.5 / total_weight
    )
    ridge = LinearRegression(
        weightCol="weight", regParam=reg_param, standardization=False, tol=1e-12
    )
    model = ridge.setMaxIter(1_000).fit(with_features(examples))
    return lambda df, name: model.transform(with_features(df)).select(
        *df.columns, F.round("prediction", ROUNDING_DIGITS).alias(name)
    )


def _linear_predictor(
    intercept: float, coefficients: Iterable[float], numbers: Sequence[Column]
) -> Column:
    terms = (
        _rounded_coefficient(coef) * feature
        for coef, feature in zip(coefficients, numbers)
    )
    return sum(terms, _rounded_coefficient(intercept))


def _rounded_coefficient(value: float) -> Column:
    return F.lit(round(float(value), ROUNDING_DIGITS))
