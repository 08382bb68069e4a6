"""Select a map's zones by search, manual picks, import or quick action.

A selection has one row per map and selected zone, with the zone's ``n_features``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecover.operators.joins import salted_join, lookup
from zonecover.operators.matching import (
    get_matched_codes,
    build_presence_annotations,
    get_unmatched_codes,
)
from zonecover.operators.ordering import top_n_per_group, number_rows
from zonecover.operators.zones import LAYER_KEY, MAP_KEY
from zonecover.storage.scratch import materialize

DEFAULT_SELECTION_SIZE = 5
SELECT_ALL = "all"
SELECT_NONE = "none"
INVERT = "invert"
QUICK_ACTIONS = (SELECT_ALL, SELECT_NONE, INVERT)

SELECTION_COLUMNS = [*MAP_KEY, "code", "n_features"]
_SEARCH_KEY = [*LAYER_KEY, "needle"]
_MAX_SHORT_CODE_LENGTH = 32


def search_zones(maps: DataFrame, domain: DataFrame) -> DataFrame:
    """Return zones whose code contains the map's ``search_text``, with a lexicographic ``position``.

    Matching is literal and case-insensitive; a null or empty search text matches every zone. Each
    distinct layer and search text is evaluated once, however many maps share it.
    """
    searches = maps.select(*MAP_KEY, _normalized_search_text())
    matches = number_rows(_find_search_matches(searches, domain), _SEARCH_KEY, ["code"])
    return salted_join(searches, matches, _SEARCH_KEY, "map_id", "code").select(
        *SELECTION_COLUMNS, "position"
    )


def default_selection(
    maps: DataFrame, domain: DataFrame, n: int = DEFAULT_SELECTION_SIZE
) -> DataFrame:
    """Return the first ``n`` zones matching each map's search, in lexicographic order."""
    searches = maps.select(*MAP_KEY, _normalized_search_text())
    top_matches = top_n_per_group(
        _find_search_matches(searches, domain), _SEARCH_KEY, ["code"], n
    )
    return lookup(searches, top_matches, _SEARCH_KEY).select(*SELECTION_COLUMNS)


def manual_picks(maps: DataFrame) -> DataFrame:
    """Return each map's distinct raw picks, with the 1-based ``position`` of their first occurrence."""
    return (
        maps.select(*MAP_KEY, F.posexplode("manual_picks").alias("index", "code"))
        .filter(F.col("code").isNotNull())
        .groupBy(*MAP_KEY, "code")
        .agg((F.min("index") + 1).cast("long").alias("position"))
    )


def get_picked_zones(maps: DataFrame, domain: DataFrame) -> DataFrame:
    """Return the manually selected zones."""
    return get_matched_codes(manual_picks(maps), domain).select(*SELECTION_COLUMNS)


def find_unmatched_picks(maps: DataFrame, domain: DataFrame) -> DataFrame:
    """Return the manual picks that match no feature."""
    return get_unmatched_codes(manual_picks(maps), domain)


def resolve_selection(
    maps: DataFrame, imported: DataFrame, domain: DataFrame
) -> DataFrame:
    """Resolve each map's selection and its ``origin``.

    Manual picks take precedence even if the list is empty, followed by a non-empty ``imported``
    selection, then the default. The result is filtered by the search text and may be empty.
    """
    maps_without_picks = maps.filter(F.col("manual_picks").isNull()).select(
        *MAP_KEY, "search_text"
    )
    manual_zones = lookup(
        get_picked_zones(maps, domain),
        maps.select("map_id", _normalized_search_text()),
        "map_id",
    )
    imported_zones = materialize(
        lookup(
            imported.select(*SELECTION_COLUMNS),
            maps_without_picks.select("map_id", _normalized_search_text()),
            "map_id",
        )
    )
    imported_map_ids = imported_zones.select("map_id").distinct()
    default_maps = materialize(
        maps_without_picks.join(imported_map_ids, "map_id", "left_anti")
    )
    matches_search = F.lower("code").contains(F.col("needle"))

    def with_origin(selection: DataFrame, origin: str) -> DataFrame:
        return selection.select(*SELECTION_COLUMNS, F.lit(origin).alias("origin"))

    return (
        with_origin(manual_zones.filter(matches_search), "manual")
        .union(with_origin(imported_zones.filter(matches_search), "imported"))
        .union(with_origin(default_selection(default_maps, domain), "default"))
    )


def select_all(maps: DataFrame, domain: DataFrame) -> DataFrame:
    """Select every zone in each map's layer, ignoring the search text."""
    return salted_join(
        maps.select(*MAP_KEY), domain, LAYER_KEY, "map_id", "code"
    ).select(*SELECTION_COLUMNS)


def select_none(maps: DataFrame, selection: DataFrame) -> DataFrame:
    """Remove all rows for the given maps from the selection."""
    return lookup(selection, maps.select("map_id"), "map_id", "left_anti").select(
        *SELECTION_COLUMNS
    )


def invert_selection(
    maps: DataFrame, selection: DataFrame, domain: DataFrame
) -> DataFrame:
    """Return the unselected zones of each given map, ignoring the search text."""
    annotations = build_presence_annotations(selection)
    zones = salted_join(
        maps.select(*MAP_KEY), domain, LAYER_KEY, "map_id", "code", marks=annotations
    )
    return zones.filter(F.col(annotations.value).isNull()).select(*SELECTION_COLUMNS)


def apply_quick_action(
    maps: DataFrame, selection: DataFrame, domain: DataFrame
) -> DataFrame:
    """Apply each map's ``quick_action`` to the selection. Unknown actions are ignored."""
    action = F.col("quick_action")
    return (
        select_none(maps.filter(action.isin(*QUICK_ACTIONS)), selection)
        .union(select_all(maps.filter(action == SELECT_ALL), domain))
        .union(invert_selection(maps.filter(action == INVERT), selection, domain))
    )


def _normalized_search_text() -> Column:
    return F.lower(F.coalesce("search_text", F.lit(""))).alias("needle")


def _find_search_matches(searches: DataFrame, domain: DataFrame) -> DataFrame:
    """Return the zones matching each distinct search.

    To avoid comparing every search term with every zone, codes are split into n-grams of the term
    lengths used on their layer and equi-joined. Very long codes are rare and are matched directly.
    """
    search_terms = searches.select(*_SEARCH_KEY).distinct()
    text, length = F.col("text"), F.col("length")
    zones = domain.withColumn("text", F.lower("code"))
    is_short = F.length("code") <= _MAX_SHORT_CODE_LENGTH

    term_lengths = search_terms.select(
        *LAYER_KEY, F.length("needle").alias("length")
    ).distinct()
    starts = F.sequence(F.lit(1), F.length(text) - length + 1)
    ngrams = F.array_distinct(
        F.transform(starts, lambda start: text.substr(start, length))
    )
    short_code_matches = (
        lookup(zones.filter(is_short), term_lengths, LAYER_KEY)
        .filter(length <= F.length(text))
        .select(*zones.columns, F.explode(ngrams).alias("needle"))
        .transform(lookup, search_terms, _SEARCH_KEY)
    )
    long_code_matches = lookup(search_terms, zones.filter(~is_short), LAYER_KEY).filter(
        text.contains(F.col("needle"))
    )
    return short_code_matches.unionByName(long_code_matches).drop("text")
