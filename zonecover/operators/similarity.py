"""Find maps with near-duplicate selections, using MinHash LSH to avoid comparing every pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecover.functions.digests import set_digest
from zonecover.operators.joins import salted_join, lookup
from zonecover.operators.zones import LAYER_KEY, MAP_KEY
from zonecover.storage.scratch import materialize

MIN_SIMILARITY = 0.8
MIN_ZONES = 5

# MinHash bands (Broder 1997). A pair collides in at least one band with probability 0.9998 at
# similarity 0.8, and with probability 0.003 at similarity 0.3.
_LSH_BANDS = 48
_HASHES_PER_BAND = 8


def find_similar_maps(selection: DataFrame) -> DataFrame:
    """Find map pairs with the same layer and mode whose similarity is at least ``MIN_SIMILARITY``.

    Similarity is the Jaccard index of the selected zones, and is exact for every reported pair.
    Maps with identical selections are always found. Each such group is compared with other maps
    only once, through a representative: its lowest map ID, stored in the ``model`` column.
    """
    zones = materialize(selection.select(*MAP_KEY, "code"))
    members = materialize(_group_equal_selections(zones))
    representatives = members.filter(F.col("map_id") == F.col("model"))
    representative_zones = lookup(zones, representatives, "map_id")

    similar_pairs = _verify_candidate_pairs(
        _find_candidate_pairs(representative_zones), zones
    )
    self_pairs = representatives.select("model", "model", "n_zones", F.lit(1.0))
    representative_pairs = similar_pairs.union(self_pairs)

    def alias_members(side: str) -> DataFrame:
        return members.select(
            F.col("model").alias(f"model_{side}"), F.col("map_id").alias(side)
        )

    left_expanded_pairs = materialize(
        representative_pairs.join(alias_members("a"), "model_a")
    )
    return (
        salted_join(left_expanded_pairs, alias_members("b"), ["model_b"], "a", "b")
        .filter((F.col("model_a") != F.col("model_b")) | (F.col("a") < F.col("b")))
        .select(
            F.least("a", "b").alias("map_a"),
            F.greatest("a", "b").alias("map_b"),
            "n_shared",
            "similarity",
        )
    )


def _group_equal_selections(zones: DataFrame) -> DataFrame:
    """Group identical selections by size and digest, returning ``(map_id, model, n_zones)``."""
    digests = (
        zones.groupBy(*MAP_KEY)
        .agg(F.count("*").alias("n_zones"), set_digest("code").alias("digest"))
        .filter(F.col("n_zones") >= MIN_ZONES)
    )
    selection_key = [*LAYER_KEY, "n_zones", "digest"]
    representatives = digests.groupBy(*selection_key).agg(
        F.min("map_id").alias("model")
    )
    return lookup(digests, representatives, selection_key).select(
        "map_id", "model", "n_zones"
    )


def _find_candidate_pairs(representative_zones: DataFrame) -> DataFrame:
    """Find pairs of representatives that share an LSH bucket and pass the size ratio filter."""
    min_hashes = [
        F.min(F.xxhash64("token", "band", F.lit(seed)))
        for seed in range(_HASHES_PER_BAND)
    ]
    buckets = materialize(
        representative_zones.withColumn("token", F.xxhash64(*LAYER_KEY, "code"))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(_LSH_BANDS))))
        .groupBy("model", "n_zones", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
    )

    def alias_buckets(side: str) -> DataFrame:
        return buckets.select(
            "bucket",
            F.col("model").alias(f"model_{side}"),
            F.col("n_zones").alias(f"n_{side}"),
        )

    return (
        salted_join(
            alias_buckets("a"), alias_buckets("b"), ["bucket"], "model_a", "model_b"
        )
        .filter(F.col("model_a") < F.col("model_b"))
        .filter(F.least("n_a", "n_b") / F.greatest("n_a", "n_b") >= MIN_SIMILARITY)
        .drop("bucket")
        .distinct()
    )


def _verify_candidate_pairs(candidates: DataFrame, zones: DataFrame) -> DataFrame:
    def alias_zones(id_col: str) -> DataFrame:
        return zones.select(F.col("map_id").alias(id_col), "code")

    similarity = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    return (
        candidates.join(alias_zones("model_a"), "model_a")
        .join(alias_zones("model_b"), ["model_b", "code"])
        .groupBy("model_a", "model_b", "n_a", "n_b")
        .agg(F.count("*").alias("n_shared"))
        .select("model_a", "model_b", "n_shared", similarity.alias("similarity"))
        .filter(F.col("similarity") >= MIN_SIMILARITY)
    )
