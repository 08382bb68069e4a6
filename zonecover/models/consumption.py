"""Regression of energy consumption on speed and outside temperature, per vehicle model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecover.functions.signals import is_plausible
from zonecover.operators.joins import lookup
from zonecover.operators.timeline import deduplicate_readings

# Below this speed, consumption per distance is dominated by heating rather than driving.
MIN_SPEED_KMH = 10
MIN_READINGS = 10

# Features whose squared correlation is this close to 1 are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_consumption_model(history: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Fit a linear regression of kWh per 100 km for each make and model, and report its ``rmse``.

    One aggregation fits all models, since least squares needs only means and covariances.
    The fit is null if there are too few readings, or if the features are constant or collinear.
    """
    model_key = ["make", "model_name"]
    speed = F.col("speed_kmh")
    power = F.col("power_kw")
    is_driving = is_plausible("speed_kmh") & (speed >= MIN_SPEED_KMH) & (power < 0)
    covariance_pairs = ["ss", "st", "tt", "sc", "tc", "cc"]
    moments = (
        deduplicate_readings(history)
        .filter(is_driving & is_plausible("temp_c"))
        .transform(lookup, vehicles.select("vin", *model_key).dropna(), "vin")
        .withColumns({"s": speed, "t": F.col("temp_c"), "c": -100 * power / speed})
        .groupBy(*model_key)
        .agg(
            F.count("*").alias("n_readings"),
            ((F.min("s") < F.max("s")) & (F.min("t") < F.max("t"))).alias("both_vary"),
            *(F.avg(name).alias(name) for name in "stc"),
            *(F.covar_pop(*pair).alias(pair) for pair in covariance_pairs),
        )
    )

    var_s, cov_st, var_t, cov_sc, cov_tc, var_c = map(F.col, covariance_pairs)
    determinant = var_s * var_t - cov_st * cov_st
    is_full_rank = F.col("both_vary") & (
        determinant > _COLLINEARITY_TOLERANCE * var_s * var_t
    )
    determinant = F.when(
        is_full_rank & (F.col("n_readings") >= MIN_READINGS), determinant
    )
    speed_coef = F.col("per_kmh")
    temp_coef = F.col("per_degree")
    return (
        moments.withColumn("per_kmh", (cov_sc * var_t - cov_tc * cov_st) / determinant)
        .withColumn("per_degree", (cov_tc * var_s - cov_sc * cov_st) / determinant)
        .withColumn(
            "intercept", F.col("c") - speed_coef * F.col("s") - temp_coef * F.col("t")
        )
        .withColumn(
            "rmse", F.sqrt(F.abs(var_c - speed_coef * cov_sc - temp_coef * cov_tc))
        )
        .select(*model_key, "n_readings", "intercept", "per_kmh", "per_degree", "rmse")
    )
