"""Track changes to a territory's zones between editions of its boundaries.

Editions are layers with the same ``territory_id``, ordered by ``published_on`` and ``layer_id``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecover.operators.joins import lookup
from zonecover.operators.ordering import number_rows, pair_with_previous
from zonecover.operators.zones import ZONE
from zonecover.storage.scratch import materialize

EDITION_COLUMNS = ["layer_id", "territory_id", "published_on"]


def number_editions(layers: DataFrame) -> DataFrame:
    """Return each layer with its 1-based ``position`` among its territory's editions."""
    window = Window.partitionBy("territory_id").orderBy("published_on", "layer_id")
    return layers.select(
        *EDITION_COLUMNS, F.row_number().over(window).cast("long").alias("position")
    )


def diff_editions(layers: DataFrame, keyed_features: DataFrame) -> DataFrame:
    """Return the zones ``added``, ``removed`` or ``changed`` in each edition.

    A zone is changed if its place names differ from the previous edition. Names are compared row
    by row to avoid collecting a set of names per zone.
    """
    edition_pairs = materialize(
        pair_with_previous(number_editions(layers), ["territory_id"], "layer_id")
    )
    name_counts = (
        keyed_features.filter(F.col("code").isNotNull())
        .groupBy("layer_id", "code", "nom")
        .count()
    )
    zero = F.lit(0).cast("long")
    count = F.col("count")
    after = lookup(name_counts, edition_pairs, "layer_id").withColumns(
        {"n_before": zero, "n_after": count}
    )
    before = (
        name_counts.withColumnRenamed("layer_id", "previous_layer_id")
        .transform(lookup, edition_pairs, "previous_layer_id")
        .withColumns({"n_before": count, "n_after": zero})
    )
    diff_key = ["layer_id", "code", "previous_layer_id"]
    count_aggs = [F.sum(name).alias(name) for name in ("n_before", "n_after")]
    is_name_changed = F.col("nom").isNotNull() & (F.least("n_before", "n_after") == 0)
    change_type = (
        F.when(F.col("n_before") == 0, "added")
        .when(F.col("n_after") == 0, "removed")
        .when(F.col("renamed"), "changed")
    )
    return (
        after.unionByName(before)
        .groupBy(*diff_key, "nom")
        .agg(*count_aggs)
        .groupBy(*diff_key)
        .agg(F.bool_or(is_name_changed).alias("renamed"), *count_aggs)
        .select(*diff_key, change_type.alias("difference"), "n_before", "n_after")
        .filter(F.col("difference").isNotNull())
    )


def compute_zone_validity(layers: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one validity interval per zone and run of consecutive editions containing it.

    ``zones`` must be distinct by (layer_id, code). Each edition containing a zone emits a boundary
    at its own position and at the next. Boundaries inside a run occur twice and are dropped,
    leaving only the start and end to pair up.
    """
    editions = materialize(number_editions(layers))
    group_key = ["territory_id", "code"]
    position = F.col("position")
    run_boundaries = (
        lookup(zones, editions, "layer_id")
        .select(
            *group_key, F.explode(F.array(position, position + 1)).alias("position")
        )
        .groupBy(*group_key, "position")
        .count()
        .filter(F.col("count") == 1)
    )
    runs = (
        number_rows(run_boundaries, group_key, ["position"], "end_no")
        .groupBy(*group_key, F.ceil(F.col("end_no") / 2))
        .agg(F.min(position).alias("opens"), F.max(position).alias("closes"))
    )
    opening_editions = editions.select(
        "territory_id",
        position.alias("opens"),
        F.col("layer_id").alias("first_layer_id"),
        F.col("published_on").alias("valid_from"),
    )
    closing_editions = editions.select(
        "territory_id",
        position.alias("closes"),
        F.col("published_on").alias("valid_to"),
    )
    n_editions = (F.col("closes") - F.col("opens")).alias("n_editions")
    return (
        lookup(runs, opening_editions, ["territory_id", "opens"])
        .transform(lookup, closing_editions, ["territory_id", "closes"], "left")
        .select(*group_key, "first_layer_id", "valid_from", "valid_to", n_editions)
    )


def find_outdated_layers(layers: DataFrame) -> DataFrame:
    """Return each superseded layer with its territory's ``newest_layer_id``."""
    latest_editions = layers.groupBy("territory_id").agg(
        F.max(F.struct("published_on", "layer_id"))["layer_id"].alias("newest_layer_id")
    )
    return (
        lookup(layers, latest_editions, "territory_id")
        .filter(F.col("layer_id") != F.col("newest_layer_id"))
        .select("layer_id", "newest_layer_id")
    )


def rematch_on_latest_edition(
    codes: DataFrame, layers: DataFrame, domain: DataFrame
) -> DataFrame:
    """Return the codes whose match would be ``lost`` or ``gained`` on the latest edition."""
    current_zones = domain.select(*ZONE, F.lit(True).alias("in_own"))
    latest_zones = current_zones.withColumnsRenamed(
        {"layer_id": "newest_layer_id", "in_own": "in_newest"}
    )
    return (
        lookup(codes, find_outdated_layers(layers), "layer_id")
        .transform(lookup, current_zones, ZONE, "left")
        .transform(
            lookup, latest_zones, ["newest_layer_id", "map_mode", "code"], "left"
        )
        .filter(F.col("in_own").isNull() != F.col("in_newest").isNull())
        .withColumn("effect", F.when(F.col("in_own"), "lost").otherwise("gained"))
        .select("map_id", "code", "newest_layer_id", "effect")
    )
