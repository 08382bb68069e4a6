"""Input DataFrames shared by most map plans."""

from functools import cached_property

from pyspark.sql import DataFrame

from zonecover.jobs.presence import BoundaryTables
from zonecover.operators.matching import (
    deduplicate_codes,
    drop_null_codes,
    semi_join_maps,
    get_matched_codes,
    extract_request_cells,
)
from zonecover.operators.zones import MAP_KEY, select_zone_key, build_zone_domain
from zonecover.sources.tables import Tables


class MapTables(Tables):
    """Lazy access to the maps, layers and imported requests in a data directory."""

    @cached_property
    def maps(self) -> DataFrame:
        return self["map_requests"]

    @cached_property
    def maps_with_rows(self) -> DataFrame:
        """The maps that have request rows, even if all their cells are missing."""
        return semi_join_maps(self.maps.select(*MAP_KEY), self["request_rows"])

    @cached_property
    def boundaries(self) -> BoundaryTables:
        return BoundaryTables(self["zone_features"], self["zone_layers"])

    @cached_property
    def keyed(self) -> DataFrame:
        """All features with their zone key in each mode."""
        return select_zone_key(self["zone_features"])

    @cached_property
    def domain(self) -> DataFrame:
        """The distinct zones of each layer and mode."""
        return build_zone_domain(self.keyed)

    @cached_property
    def cells(self) -> DataFrame:
        """The request cells with a non-null code."""
        return drop_null_codes(extract_request_cells(self["request_rows"]))

    @cached_property
    def codes(self) -> DataFrame:
        """Each map's distinct imported codes."""
        return deduplicate_codes(self.maps, self.cells)

    @cached_property
    def selection(self) -> DataFrame:
        """The zones matched by each map's imported codes."""
        return get_matched_codes(self.codes, self.domain)
