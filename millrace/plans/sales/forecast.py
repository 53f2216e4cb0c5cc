"""Sales prediction with a linear regression model and a baseline for comparison."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.ml.estimators import fit, predict
from millrace.operators.joins import join_lookup
from millrace.plans.sales.preparation import FEATURES, TARGET, features

# One-hot columns are collinear with the intercept. A negligible L2 penalty keeps the normal equations solvable.
_RIDGE_PENALTY = 1e-6


def predict_linear(sales: DataFrame) -> DataFrame:
    """Fit a least-squares model in a single pass over the labelled rows, then predict sales for all rows."""
    examples = features(sales).select(
        "line_id",
        F.col(TARGET).isNotNull().alias("is_train"),
        F.col(TARGET).alias("label"),
        F.array(*FEATURES).alias("features"),
    )
    model = fit(
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY),
        examples.where("is_train"),
    )
    return predict(model, examples).select(
        "line_id", "is_train", F.col("label").alias(TARGET), "prediction"
    )


def predict_baseline(sales: DataFrame) -> DataFrame:
    """Return the labelled rows with the mean sales of their outlet type as ``prediction``."""
    labelled = sales.where(F.col(TARGET).isNotNull()).select("outlet_type", TARGET)
    means = labelled.groupBy("outlet_type").agg(F.avg(TARGET).alias("prediction"))
    return join_lookup(labelled, means, "outlet_type", null_safe=True)
