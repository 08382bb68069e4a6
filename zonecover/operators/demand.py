"""Zone demand metrics for accounts and fleets, aggregated across maps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecover.functions.codes import POSTAL, pad_postal_code, unless_missing, zone_code
from zonecover.functions.sketches import distinct_estimate
from zonecover.operators.coverage import with_coverage
from zonecover.operators.joins import lookup
from zonecover.operators.matching import match_codes
from zonecover.operators.ordering import (
    top_n_per_group,
    number_rows,
    pair_with_previous,
)
from zonecover.operators.zones import LAYER_KEY, ZONE
from zonecover.storage.scratch import materialize


def find_top_requested_zones(
    maps: DataFrame, selection: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` zones per layer and mode, ranked by account count, then row count."""
    demand = (
        lookup(selection, maps.select("map_id", "account_id"), "map_id")
        .groupBy(*ZONE)
        .agg(
            F.count_distinct("account_id").alias("n_accounts"),
            F.count("*").alias("n_maps"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    return top_n_per_group(
        demand, LAYER_KEY, [F.desc("n_accounts"), F.desc("n_rows"), "code"], n
    )


def estimate_demand(maps: DataFrame, cells: DataFrame) -> DataFrame:
    """Return exact ``n_rows`` and approximate distinct codes and accounts per layer and mode."""
    return (
        cells.groupBy("map_id", "cell")
        .agg(F.count("*").alias("n_rows"))
        .transform(lookup, maps, "map_id")
        .groupBy(*LAYER_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            distinct_estimate(zone_code(F.col("cell"), F.col("map_mode"))).alias(
                "n_codes"
            ),
            distinct_estimate(F.col("account_id")).alias("n_accounts"),
        )
    )


def compute_selection_changes(maps: DataFrame, selection: DataFrame) -> DataFrame:
    """Count zones added, removed and kept since the previous map per account, layer and mode."""
    partition_cols = ["account_id", *LAYER_KEY]
    order_cols = ["requested_at", "map_id"]
    numbered_maps = number_rows(
        maps.select(*partition_cols, *order_cols), partition_cols, order_cols
    )
    map_pairs = materialize(pair_with_previous(numbered_maps, partition_cols, "map_id"))

    current_zones = selection.select("map_id", "code", F.lit(1).alias("change"))
    previous_zones = (
        selection.select(F.col("map_id").alias("previous_map_id"), "code")
        .transform(lookup, map_pairs, "previous_map_id")
        .select("map_id", "code", F.lit(-1).alias("change"))
    )
    net_changes = {"n_added": 1, "n_removed": -1, "n_kept": 0}
    counts = (
        current_zones.union(previous_zones)
        .groupBy("map_id", "code")
        .agg(F.sum("change").alias("net"))
        .groupBy("map_id")
        .agg(
            *(
                F.count_if(F.col("net") == net).alias(name)
                for name, net in net_changes.items()
            )
        )
    )
    union_size = F.col("n_added") + F.col("n_removed") + F.col("n_kept")
    return (
        map_pairs.join(counts, "map_id", "left")
        .fillna(0, list(net_changes))
        .withColumn("overlap", F.try_divide(F.col("n_kept"), union_size))
    )


def compute_fleet_home_coverage(vehicles: DataFrame, domain: DataFrame) -> DataFrame:
    """Compute each fleet's layer coverage from its vehicles' home postal codes."""
    home_code_counts = (
        vehicles.filter(F.col("layer_id").isNotNull())
        .withColumn("map_mode", F.lit(POSTAL))
        .withColumn("code", pad_postal_code(unless_missing(F.col("home_cp"))))
        .groupBy("fleet_id", *ZONE)
        .count()
    )
    is_missing = F.col("code").isNull()
    is_unmatched = ~is_missing & ~F.col("found")
    fleet_counts = (
        match_codes(home_code_counts, domain)
        .groupBy("fleet_id", *LAYER_KEY)
        .agg(
            F.sum("count").alias("n_vehicles"),
            F.sum(F.when(is_missing, F.col("count")).otherwise(0)).alias("n_no_code"),
            F.sum(F.when(is_unmatched, F.col("count")).otherwise(0)).alias("n_unknown"),
            F.count_if("found").alias("n_selected"),
        )
    )
    return with_coverage(fleet_counts, domain)
