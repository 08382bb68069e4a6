"""Schemas and readers for a data folder's Parquet tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonecover.functions.geometry import GEOMETRY_TYPE
from zonecover.functions.signals import SIGNAL_TYPES
from zonecover.storage.folder import Location

_SIGNAL_COLUMNS = ", ".join(
    f"{name} {data_type}" for name, data_type in SIGNAL_TYPES.items()
)

# Timestamps are in UTC and stored without a time zone.
SCHEMAS = {
    # A shapefile upload and its requested map settings.
    "layer_uploads": "upload_id long, map_mode string, key_column string, zone_list string",
    # An uploaded ZIP archive or individual shapefile component. A higher file_id is newer.
    "bundle_files": """
        file_id long, upload_id long, file_path string, uploaded_at timestamp_ntz,
        file_bytes binary""",
    # A published version of a territory's boundaries.
    "zone_layers": """
        layer_id long, territory_id long, layer_name string, crs string, published_on date""",
    # A layer feature, with its department code, postal code and place name.
    "zone_features": f"""
        feature_id long, layer_id long, dep string, code_post string, nom string,
        population long, geom {GEOMETRY_TYPE}""",
    # A request to render a map on a stored layer. manual_picks is null if the picker was not used.
    "map_requests": """
        map_id long, account_id long, layer_id long, map_mode string, zone_list string,
        search_text string, manual_picks array<string>, quick_action string,
        color_active string, color_inactive string, requested_at timestamp_ntz""",
    # A row of a map's imported CSV. cp is the requested code, and row_id gives the order.
    "request_rows": """
        row_id long, map_id long, ville string, cp string, region_name string,
        imported_at timestamp_ntz""",
    # A map's raw CSV file.
    "request_files": "map_id long, file_name string, csv_column string, file_bytes binary",
    # A registered vehicle. layer_id references its fleet's map layer, with coordinates in degrees.
    "vehicles": """
        vin string, fleet_id long, layer_id long, make string, model_name string,
        battery_kwh double, registered_on date, home_cp string, activated_at timestamp_ntz,
        deactivated_at timestamp_ntz""",
    # A message delivered by the broker. Rows with the same event_id are exact duplicates.
    "telemetry_messages": """
        event_id long, vin string, ts timestamp_ntz, received_at timestamp_ntz, payload string""",
    # A compacted reading. soc is the state of charge in percent; positive power means charging.
    "telemetry_history": f"event_id long, vin string, ts timestamp_ntz, {_SIGNAL_COLUMNS}",
    # A JSON file written to the landing zone for a stop.
    "landing_files": "file_path string, written_at timestamp_ntz, file_text string",
    # A scraped snapshot of a used-vehicle listing. soh_pct is the advertised battery state of health.
    "battery_listings": """
        listing_id long, site_name string, scraped_at timestamp_ntz, make string,
        model_name string, registered_on date, odometer_km double, price_eur double,
        soh_pct double""",
    # A raw response from a vehicle data provider. Rows with the same response_id are exact duplicates.
    "provider_responses": """
        response_id long, provider string, received_at timestamp_ntz, body string""",
    # The PNG or JPEG logo of a map.
    "map_logos": "map_id long, file_name string, file_bytes binary",
}


class Tables:
    """Reads tables by name with their declared schemas: ``Tables(spark, folder)["vehicles"]``."""

    def __init__(self, spark: SparkSession, folder: Location):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        schema = StructType.fromDDL(SCHEMAS[name])
        table = self._spark.read.schema(schema).parquet(
            f"{self._folder}/{name}.parquet"
        )
        return table.select(*schema.names)

    def stream(self, name: str, bytes_per_batch: int = 64 << 30) -> DataFrame:
        """Read the table as a streaming DataFrame, including files added later."""
        reader = self._spark.readStream.schema(SCHEMAS[name])
        # A plain streaming source path must be a directory; a glob can also match a single file.
        pattern = f"{self._folder}/{name}.{{parquet}}"
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)
