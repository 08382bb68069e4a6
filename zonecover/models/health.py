"""Battery state of health (SoH) prediction from used-vehicle listings."""

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecover.operators.joins import lookup
from zonecover.operators.listings import valid_reported_health, normalize_make_and_model
from zonecover.operators.ordering import top_n_per_group
from zonecover.storage.scratch import materialize

# Listings whose id is a multiple of this are held out of training for evaluation.
HOLDOUT_STRIDE = 5

_FEATURE_COLUMNS = ["age_days", "odometer_km"]
_NEW_BATTERY_SOH = 100.0
# Shrink each group's correction as if it had this many extra listings with zero residual.
_SHRINKAGE = 5


def predict_health(listing_snapshots: DataFrame) -> DataFrame:
    """Return each listing with ``held_out``, ``stated_soh`` and a non-null ``predicted_soh``.

    The prediction is a linear regression on age and odometer, with residual corrections by make and
    then by model. Rare or unknown models therefore stay close to the estimate for their make.
    """
    listings = materialize(
        normalize_make_and_model(
            top_n_per_group(
                listing_snapshots, ["listing_id"], [F.desc("scraped_at")], 1
            )
        ).select(
            "listing_id",
            (F.col("listing_id") % HOLDOUT_STRIDE == 0).alias("held_out"),
            valid_reported_health().alias("stated_soh"),
            "make",
            "model_name",
            F.date_diff(F.to_date("scraped_at"), "registered_on").alias("age_days"),
            "odometer_km",
        )
    )
    is_training = ~F.col("held_out") & F.col("stated_soh").isNotNull()
    predictions = listings.withColumn(
        "estimate", _fit_degradation_model(listings.filter(is_training))
    )
    for group_key in (["make"], ["make", "model_name"]):
        correction = F.sum(F.col("stated_soh") - F.col("estimate")) / (
            F.count("*") + _SHRINKAGE
        )
        corrections = (
            predictions.filter(is_training)
            .groupBy(*group_key)
            .agg(correction.alias("shift"))
        )
        predictions = (
            lookup(predictions, corrections, group_key, "left")
            .withColumn("estimate", F.col("estimate") + F.coalesce("shift", F.lit(0.0)))
            .drop("shift")
        )
    clamped_soh = F.least(F.greatest("estimate", F.lit(0.0)), F.lit(_NEW_BATTERY_SOH))
    return predictions.select(
        "listing_id", "held_out", "stated_soh", clamped_soh.alias("predicted_soh")
    )


def held_out_error(predictions: DataFrame) -> DataFrame:
    """Return one row of ``n_listings``, ``rmse`` and ``mae`` over labeled holdout listings."""
    error = F.col("predicted_soh") - F.col("stated_soh")
    return predictions.filter("held_out").agg(
        F.count(error).alias("n_listings"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    )


def _fit_degradation_model(training_data: DataFrame) -> Column:
    """Fit a regression per feature subset and predict from each listing's non-null features."""
    column_names = [*_FEATURE_COLUMNS, "stated_soh"]
    has_all_features = sum(map(F.col, _FEATURE_COLUMNS)).isNotNull()
    values = [F.when(has_all_features, F.col(name)) for name in column_names]
    baseline_soh, means, covariances = training_data.agg(
        F.coalesce(F.avg("stated_soh"), F.lit(_NEW_BATTERY_SOH)),
        F.array(*map(F.avg, values)),
        F.array(*(F.covar_pop(a, b) for a in values for b in values)),
    ).first()
    if None in means:
        return F.lit(baseline_soh)

    cov_matrix = np.reshape(covariances, (len(column_names), len(column_names)))
    estimates = []
    for n_features in range(len(_FEATURE_COLUMNS), 0, -1):
        for subset in combinations(range(len(_FEATURE_COLUMNS)), n_features):
            slopes = np.linalg.lstsq(
                cov_matrix[np.ix_(subset, subset)], cov_matrix[subset, -1]
            )[0]
            terms = (
                (F.col(column_names[i]) - means[i]) * float(slope)
                for i, slope in zip(subset, slopes)
            )
            estimates.append(sum(terms, F.lit(means[-1])))
    return F.coalesce(*estimates, F.lit(baseline_soh))
