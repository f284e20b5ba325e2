"""Predict which oil wells are plugged. Wells whose recorded status differs from the prediction are worth reviewing."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewell.formats import codes
from tapewell.functions.numbers import floor_to_multiple
from tapewell.sources.scratch import stage, stage_with_metrics

HOLDOUT_LAST_DIGITS = ("0", "5")
DEPTH_STEP_FT = 500
FEATURE_COLUMNS = (
    "orig_compl_year",
    "total_depth_ft",
    "district_code",
    "water_land_code",
)

# Center and scale of each numeric feature. Features are scaled so that a coefficient of 1 is a plausible
# effect size: a log-odds change of 1 per scale unit, or 0.25 for a given district or water/land code.
_NUMERIC_FEATURES = {"orig_compl_year": (1980, 25), "total_depth_ft": (5000, 4000)}
_CATEGORICAL_FEATURES = {
    "district_code": codes.DISTRICT_CODES,
    "water_land_code": codes.WATER_LAND_CODES,
}
_CATEGORICAL_SCALE = 0.25

# L2 penalty with the weight of a few wells, so it only matters for small samples.
_REGULARIZATION = 4


def plug_probabilities(wells: DataFrame) -> DataFrame:
    """Predict each well's probability of being plugged, using a model trained on the non-holdout wells.

    Wells with duplicate API numbers are excluded, since their labels may conflict. A fifth of the rest are
    held out by the last digit of the API number, so that the model can be evaluated on unseen data.
    """
    agg_exprs = [F.first(name).alias(name) for name in ("is_plugged", *FEATURE_COLUMNS)]
    unique_wells = (
        wells.groupBy("api_number")
        .agg(F.count("*").alias("rows"), *agg_exprs)
        .filter(F.col("rows") == 1)
    )
    is_holdout = F.substring("api_number", -1, 1).isin(*HOLDOUT_LAST_DIGITS)
    unique_wells = stage(unique_wells.withColumn("is_holdout", is_holdout), "wells")
    probability = fit_plug_probability(unique_wells.filter(~F.col("is_holdout")))
    return unique_wells.select(
        "api_number", "is_plugged", "is_holdout", probability.alias("plug_probability")
    )


def fit_plug_probability(wells: DataFrame) -> Column:
    """Fit a logistic regression and return it as an expression over `FEATURE_COLUMNS`.

    Wells are first counted by label and binned features. The solver iterates over these weighted rows, whose
    number is bounded regardless of the number of wells. If only one class is present, no model is fitted
    and every well gets the Laplace-smoothed plug rate.
    """
    binned_cols = {
        name: F.when(F.col(name).isin(*categories), F.col(name))
        for name, categories in _CATEGORICAL_FEATURES.items()
    }
    binned_cols["total_depth_ft"] = (
        floor_to_multiple(F.col("total_depth_ft"), DEPTH_STEP_FT) + DEPTH_STEP_FT // 2
    )
    bin_counts = (
        wells.withColumns(binned_cols)
        .groupBy(*FEATURE_COLUMNS, F.col("is_plugged").cast("int").alias("label"))
        .count()
    )
    bin_counts, metrics = stage_with_metrics(
        bin_counts,
        "cells",
        total=F.sum("count"),
        plugged=F.sum(F.col("count") * F.col("label")),
    )
    total_count = metrics["total"] or 0
    plugged_count = metrics["plugged"] or 0
    if plugged_count in (0, total_count):
        return F.lit((plugged_count + 1) / (total_count + 2))

    features = _features()
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=_REGULARIZATION / total_count
    )
    model = estimator.fit(
        bin_counts.withColumn("features", array_to_vector(F.array(features)))
    )
    terms = [
        feature * _round_coefficient(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    ]
    return 1 / (1 + F.exp(-sum(terms, _round_coefficient(model.intercept))))


def _features() -> list[Column]:
    features = []
    for name, (center, scale) in _NUMERIC_FEATURES.items():
        features += [
            F.coalesce((F.col(name) - center) / scale, F.lit(0.0)),
            F.isnull(name).cast("double"),
        ]
    for name, categories in _CATEGORICAL_FEATURES.items():
        features += [
            F.when(F.col(name) == code, _CATEGORICAL_SCALE).otherwise(0.0)
            for code in categories
        ]
    return features


def _round_coefficient(coefficient: float) -> float:
    """Round off floating-point noise, which varies with task completion order."""
    return round(float(coefficient), 6)
