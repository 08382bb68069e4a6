"""Diagnose unmatched zone codes and suggest corrections."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecover.functions.codes import DEPT, other_mode, zone_code
from zonecover.operators.joins import lookup
from zonecover.operators.matching import get_unmatched_codes
from zonecover.operators.zones import LAYER_KEY, ZONE
from zonecover.storage.scratch import materialize

_WHITESPACE = " \t\N{NO-BREAK SPACE}"

# Generating every deletion key is quadratic in code length, so it is only done up to this length.
_SHORT_CODE_LENGTH = 32


def diagnose_unmatched(cells: DataFrame, domain: DataFrame) -> DataFrame:
    """Find the first single repair that resolves each unmatched row from ``deduplicate_cells``.

    ``cause`` identifies the repair and ``repaired_code`` the matching zone. The cause is
    ``wrong_mode`` if the cell only matches in the layer's other mode, or ``unknown`` if no repair
    works.
    """
    cell, mode = F.col("cell"), F.col("map_mode")
    repairs = {
        "white_space": (F.translate(cell, _WHITESPACE, ""), mode),
        "decimal": (F.regexp_replace(cell, r"\.0\z", ""), mode),
        "case": (F.translate(cell, ascii_lowercase, ascii_uppercase), mode),
        "lost_zero": (
            F.when(mode == DEPT, F.concat(F.lit("0"), cell)).otherwise(cell),
            mode,
        ),
        "wrong_mode": (cell, other_mode(mode)),
    }
    candidates = [
        F.struct(
            F.lit(rank).alias("rank"),
            F.lit(name).alias("cause"),
            candidate_mode.alias("map_mode"),
            zone_code(text, candidate_mode).alias("code"),
        )
        for rank, (name, (text, candidate_mode)) in enumerate(repairs.items())
    ]
    matched_rank = F.when(F.col("n_features").isNotNull(), F.col("rank"))
    cause = F.coalesce(F.min_by("cause", matched_rank), F.lit("unknown"))
    return (
        get_unmatched_codes(cells, domain)
        .select("map_id", "cell", "n_rows", "layer_id", F.inline(F.array(*candidates)))
        .transform(lookup, domain, ZONE, "left")
        .groupBy("map_id", "cell", "n_rows")
        .agg(cause.alias("cause"), F.min_by("code", matched_rank).alias("code"))
        .withColumn(
            "repaired_code", F.when(F.col("cause") != "wrong_mode", F.col("code"))
        )
        .drop("code")
    )


def suggest_codes(codes: DataFrame, domain: DataFrame) -> DataFrame:
    """Suggest the most requested zone at edit distance 1 for each unmatched code in a layer.

    An edit is a single-character insertion, deletion or substitution.
    """
    demand = codes.groupBy(*ZONE).agg(F.sum("n_rows").alias("n_rows"))
    all_codes = materialize(demand.join(domain, ZONE, "full").fillna(0, ["n_rows"]))
    is_zone = F.col("n_features").isNotNull()
    unmatched = all_codes.filter(~is_zone).select(*ZONE, "n_rows")
    zones = (
        all_codes.filter(is_zone)
        .select(*ZONE, -F.col("n_rows"))
        .toDF(*LAYER_KEY, "zone", "rank")
    )
    return (
        _find_short_code_candidates(unmatched, zones)
        .unionByName(_find_long_code_candidates(unmatched, zones))
        .distinct()
        .groupBy(*ZONE, "n_rows")
        .agg(
            F.count("*").alias("n_candidates"),
            F.min(F.struct("rank", "zone"))["zone"].alias("suggestion"),
        )
    )


def _find_short_code_candidates(unmatched: DataFrame, zones: DataFrame) -> DataFrame:
    """Join on positional deletion keys, so every resulting pair is exactly one edit apart."""

    def deletion_keys(text: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(text))
        return F.transform(
            positions,
            lambda pos: _deletion_key(pos, F.overlay(text, F.lit(""), pos, 1)),
        )

    code, zone = F.col("code"), F.col("zone")
    missing_char_keys = F.transform(
        F.sequence(F.lit(1), F.length(code) + 1), lambda pos: _deletion_key(pos, code)
    )
    extra_char_keys = F.transform(
        deletion_keys(code), lambda key: _deletion_key(F.lit(0), key["rest"])
    )
    keyed_codes = unmatched.filter(F.length(code) <= _SHORT_CODE_LENGTH + 1).select(
        "*",
        F.inline(
            F.array_distinct(
                F.concat(deletion_keys(code), missing_char_keys, extra_char_keys)
            )
        ),
    )
    keyed_zones = zones.filter(F.length(zone) <= _SHORT_CODE_LENGTH).select(
        "*",
        F.inline(F.array_append(deletion_keys(zone), _deletion_key(F.lit(0), zone))),
    )
    return lookup(keyed_codes, keyed_zones, [*LAYER_KEY, "at", "rest"]).drop(
        "at", "rest"
    )


def _find_long_code_candidates(unmatched: DataFrame, zones: DataFrame) -> DataFrame:
    """Use each half of a zone code as a blocking key, since a single edit leaves one intact."""

    def explode_halves(df: DataFrame, column_name: str) -> DataFrame:
        half_length = F.floor(F.col("length") / 2).cast("int")
        return df.withColumn(
            "half",
            F.explode(
                F.array(
                    F.left(column_name, half_length), F.right(column_name, half_length)
                )
            ),
        )

    candidate_lengths = F.explode(
        F.sequence(F.length("code") - 1, F.length("code") + 1)
    )
    long_codes = unmatched.filter(F.length("code") >= _SHORT_CODE_LENGTH).withColumn(
        "length", candidate_lengths
    )
    long_zones = zones.withColumn("length", F.length("zone")).filter(
        F.col("length") > _SHORT_CODE_LENGTH
    )
    return (
        lookup(
            explode_halves(long_codes, "code"),
            explode_halves(long_zones, "zone"),
            [*LAYER_KEY, "length", "half"],
        )
        .filter(_is_one_edit_apart(F.col("code"), F.col("zone")))
        .drop("length", "half")
    )


def _is_one_edit_apart(a: Column, b: Column) -> Column:
    """Check whether two strings are one edit apart by comparing suffixes after the first mismatch.

    The strings must be unequal and differ in length by at most one. The mismatch is found by binary
    search, avoiding the quadratic cost of ``levenshtein``.
    """

    def extend_prefix(prefix_length: Column, step: Column) -> Column:
        next_length = prefix_length + step
        return F.when(
            F.left(a, next_length) == F.left(b, next_length), next_length
        ).otherwise(prefix_length)

    def suffix_after_edit(text: Column, other: Column) -> Column:
        return F.substr(
            text, prefix_length + 1 + (F.length(text) >= F.length(other)).cast("int")
        )

    prefix_length = F.aggregate(
        F.lit([1 << bit for bit in reversed(range(31))]), F.lit(0), extend_prefix
    )
    return suffix_after_edit(a, b) == suffix_after_edit(b, a)


def _deletion_key(pos: Column, remainder: Column) -> Column:
    """Build a join key for zones equal to ``remainder`` after a deletion at ``pos`` (0: none)."""
    return F.struct(pos.alias("at"), remainder.alias("rest"))
