"""Cross-validate a baseline rating predictor: global mean plus movie bias plus user bias."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.containers import array_mean
from millrace.operators.joins import join_lookup
from millrace.operators.materialize import snapshot
from millrace.plans.ratings.splits import NUM_FOLDS, with_test_fold


def cross_validate(ratings: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Return ``n_train``, ``n_test`` and test ``rmse`` per ``test_fold``, plus the ``mean_rmse`` across folds.

    Folds are assigned before filtering to ratings from 1 to 5 with a non-null user and movie. Movie bias is the mean
    deviation from the training mean, and user bias is the mean residual after subtracting both. Unseen movies and
    users have zero bias. All folds are trained and evaluated together, in one aggregation by movie and one by user.
    """
    fold_ids = range(1, num_folds + 1)
    rating = F.col("rating")

    def mask_test_rows(fold: int, value: Column) -> Column:
        return F.when(F.col("test_fold") != fold, value)

    ratings_with_folds = with_test_fold(
        ratings.select("line_id", "user_id", "movie_id", "rating"), num_folds
    ).drop("line_id")
    train_means = {
        f"mean_{fold}": F.avg(mask_test_rows(fold, rating)) for fold in fold_ids
    }
    valid = snapshot(
        ratings_with_folds.where(rating.between(1, 5)).dropna(), **train_means
    )
    movie_means = [
        F.coalesce(mean, F.lit(valid.totals[name] or 0.0)).alias(name)
        for name, mean in train_means.items()
    ]
    movie_stats = valid.frame.groupBy("movie_id").agg(
        F.count("*").alias("n"), *movie_means
    )

    def aggregate_user_errors(fold: int) -> Column:
        """Return a user's test row count and sum of squared errors, as ``n * (variance + mean_error ** 2)``."""
        residual = rating - F.col(f"mean_{fold}")
        test_residual = F.when(F.col("test_fold") == fold, residual)
        mean_error = F.avg(test_residual) - F.coalesce(
            F.avg(mask_test_rows(fold, residual)), F.lit(0.0)
        )
        sse = F.count(test_residual) * (
            F.var_pop(test_residual) + mean_error * mean_error
        )
        return F.struct(F.count(test_residual).alias("n"), sse.alias("squares")).alias(
            f"fold_{fold}"
        )

    def compute_fold_metrics(fold: int) -> Column:
        n_test = F.coalesce(F.sum(f"fold_{fold}.n"), F.lit(0))
        rmse = F.when(
            n_test < valid.rows,
            F.sqrt(F.try_divide(F.sum(f"fold_{fold}.squares"), n_test)),
        )
        metrics = {
            "test_fold": F.lit(fold),
            "n_train": valid.rows - n_test,
            "n_test": n_test,
            "rmse": rmse,
        }
        return F.struct(*[value.alias(name) for name, value in metrics.items()])

    user_errors = (
        join_lookup(valid.frame, movie_stats, "movie_id", weight="n")
        .groupBy("user_id")
        .agg(*map(aggregate_user_errors, fold_ids))
    )
    results = user_errors.agg(
        F.array(*map(compute_fold_metrics, fold_ids)).alias("results")
    )
    return results.select(
        F.inline("results"), array_mean(F.col("results.rmse")).alias("mean_rmse")
    )
