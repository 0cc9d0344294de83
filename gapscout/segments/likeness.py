"""Similarity search and success prediction based on standardized area profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.operators.neighbours import DEFAULT_REACH, find_most_similar
from gapscout.operators.regression import fit_ridge, linear_prediction
from gapscout.operators.scaling import standardize
from gapscout.schemas import AREA_KEYS, FEATURE_COLUMNS
from gapscout.scoring.market import Market
from gapscout.scoring.model import ZSCORE_COLUMNS


def find_similar_areas(
    areas: DataFrame, k: int = 10, reach: float = DEFAULT_REACH
) -> DataFrame:
    """Return the ``k`` most similar other areas for each area. A ``reach`` of 1 makes the search exact."""
    return find_most_similar(
        standardize(areas, FEATURE_COLUMNS), AREA_KEYS, ZSCORE_COLUMNS, k, reach
    )


def predict_success(market: Market, l2_penalty: float = 1.0) -> DataFrame:
    """Regress each group's mean success on the profiles of areas with supply, then predict for all areas."""
    market = Market(standardize(market.areas, FEATURE_COLUMNS), market.groups)
    models = fit_ridge(
        market.supplied(), ["category_group"], ZSCORE_COLUMNS, "avg_success", l2_penalty
    )
    joined_df = market.supply().join(models, "category_group")
    return joined_df.select(
        "category_group",
        *AREA_KEYS,
        F.expr("IF(current_supply > 0, avg_success, NULL) AS observed_success"),
        linear_prediction(ZSCORE_COLUMNS).alias("predicted_success"),
    )


def cross_validate_success(
    market: Market, num_folds: int = 5, l2_penalty: float = 1.0
) -> DataFrame:
    """Return each group's cross-validated RMSE for ``predict_success`` and for a mean baseline.

    ``skill`` is the relative reduction in squared error compared with the baseline. Folds are split
    by postal code to avoid leakage, since areas with the same code have the same success value. All
    folds are fitted in one pass.
    """
    areas = standardize(market.areas, FEATURE_COLUMNS).withColumn(
        "fold", F.expr(f"int(crc32(postal_code) % {num_folds})")
    )
    supplied_df = Market(areas, market.groups).supplied()
    model_keys = ["category_group", "fold"]
    train_df = supplied_df.withColumn(
        "fold", F.expr(f"explode(array_remove(sequence(0, {num_folds - 1}), fold))")
    )
    validation_df = supplied_df.join(
        fit_ridge(train_df, model_keys, ZSCORE_COLUMNS, "avg_success", l2_penalty),
        model_keys,
    )
    return (
        validation_df.withColumn("predicted", linear_prediction(ZSCORE_COLUMNS))
        .groupBy("category_group")
        .agg(
            F.expr("count(*) AS area_count"),
            F.expr("sqrt(avg(pow(predicted - avg_success, 2))) AS model_rmse"),
            F.expr("sqrt(avg(pow(target_mean - avg_success, 2))) AS mean_rmse"),
        )
        .selectExpr("*", "1 - pow(try_divide(model_rmse, mean_rmse), 2) AS skill")
    )
