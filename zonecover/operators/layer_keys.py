"""Resolve the zone key attribute of uploaded layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecover.functions.codes import DEPT, POSTAL, zone_code
from zonecover.functions.labels import join_names
from zonecover.operators.joins import lookup

# Key attribute for each map mode, used when an upload does not specify one.
DEFAULT_KEY_ATTRIBUTES = {POSTAL: "ID", DEPT: "DEP"}


def with_key_attribute(uploads: DataFrame, layers: DataFrame) -> DataFrame:
    """Resolve each upload's ``key_column`` and validate it against the layer's attributes.

    ``problem`` holds the error if the layer is missing or invalid. Otherwise ``found`` indicates
    whether an attribute has exactly that name, and ``available`` lists all attribute names.
    """
    default_key = F.when(
        F.col("map_mode") == POSTAL, DEFAULT_KEY_ATTRIBUTES[POSTAL]
    ).otherwise(DEFAULT_KEY_ATTRIBUTES[DEPT])
    error = F.coalesce(
        "problem", F.when(F.col("source").isNull(), "no shapefile was uploaded")
    )
    return (
        uploads.join(layers, "upload_id", "left")
        .withColumns(
            {"key_column": F.coalesce("key_column", default_key), "problem": error}
        )
        .withColumn("found", F.array_contains("fields.name", F.col("key_column")))
        .withColumn("available", join_names(F.col("fields.name")))
        .select(*uploads.columns, "prj", "problem", "found", "available")
    )


def key_uploaded_features(checked_uploads: DataFrame, features: DataFrame) -> DataFrame:
    """Extract each feature's zone ``code`` for uploads whose key attribute was found.

    The upload id is used as ``layer_id``.
    """
    key_value = F.try_element_at("attributes", F.col("key_column"))
    key_settings = checked_uploads.filter("found").select(
        "upload_id", "map_mode", "key_column"
    )
    return lookup(features, key_settings, "upload_id").select(
        F.col("upload_id").alias("layer_id"),
        "map_mode",
        zone_code(key_value, F.col("map_mode")).alias("code"),
        F.col("record_no").alias("feature_id"),
        "geom",
    )


def with_key_counts(checked_uploads: DataFrame, keyed_features: DataFrame) -> DataFrame:
    """Add ``n_features``, ``n_blank`` (null keys) and ``n_zones``; all null if the key is unreadable."""
    count_aggs = {
        "n_features": F.count("*"),
        "n_blank": F.count_if(F.col("code").isNull()),
        "n_zones": F.count_distinct("code"),
    }
    counts_by_upload = keyed_features.groupBy(F.col("layer_id").alias("upload_id")).agg(
        *(agg.alias(name) for name, agg in count_aggs.items())
    )
    is_readable = F.col("problem").isNull() & F.col("found")
    return checked_uploads.join(counts_by_upload, "upload_id", "left").withColumns(
        {name: F.when(is_readable, F.coalesce(name, F.lit(0))) for name in count_aggs}
    )
