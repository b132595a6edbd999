"""Feature and estimator helpers shared by the delivery-time models."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.settings import DEFAULT_WEIGHT_KG, MAX_WEIGHT_KG


def plausible_weight_kg() -> Column:
    """Return the order's weight, or the default if it is null or out of range (probably a data entry error)."""
    weight = F.col("weight_kg")
    return F.when((weight > 0) & (weight < MAX_WEIGHT_KG), weight).otherwise(
        DEFAULT_WEIGHT_KG
    )


def feature_vector(*features: Column) -> Column:
    """Assemble numeric columns into a Spark ML feature vector."""
    return array_to_vector(F.array(*features).cast("array<double>"))


def ridge_regression(
    label_col: str, prediction_col: str, penalty: float
) -> GeneralizedLinearRegression:
    """Create a ridge regression estimator. Unlike ``LinearRegression``, it fits in a single pass over the data."""
    return GeneralizedLinearRegression(
        labelCol=label_col, predictionCol=prediction_col, regParam=penalty
    )
