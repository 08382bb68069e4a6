"""Normalize broker messages and provider-specific responses into a single time series."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecover.functions.labels import join_names
from zonecover.functions.signals import SIGNALS, last_non_null, complete_position
from zonecover.operators.messages import VIN_PATTERN, with_signals
from zonecover.sources.provider_formats import FORMATS, Format
from zonecover.storage.scratch import materialize

BROKER = "broker"

_SCALAR_SIGNALS = [name for name in SIGNALS if name not in ("lat", "lon")]
_RESPONSE_COLUMNS = ["provider", "response_id", "received_at"]
# Ordered by validation stage, matching the checks in ``unify_feeds``.
_REJECT_REASONS = ["unknown_provider", "bad_body", "no_signal", "bad_vin", "bad_time"]


class UnifiedFeeds(NamedTuple):
    """The result of ``unify_feeds``.

    ``series`` has one row per ``vin`` and ``ts`` with a measured signal, and lists the
    ``providers`` that reported it. ``rejects`` has every response or message that produced no
    measurement, with the ``reason``.
    """

    series: DataFrame
    rejects: DataFrame


def unify_feeds(
    responses: DataFrame, deliveries: DataFrame, formats: Mapping[str, Format] = FORMATS
) -> UnifiedFeeds:
    """Parse each response in its ``provider`` format and each delivery in the broker format.

    Records with the same vehicle and timestamp are merged. For conflicting signal values, the
    latest received takes precedence. Ties prefer a response over a message, then the higher ID,
    then the later entry within a body. Values are converted but not checked for plausibility.
    """
    provider = F.col("provider")
    messages = with_signals(deliveries).withColumns(
        {
            "provider": F.lit(BROKER),
            "response_id": F.col("event_id"),
            "is_object": F.col("payload_ok"),
            "place": F.array(F.lit(0)),
        }
    )
    parsed_feeds = [
        messages,
        *(parse(responses.filter(provider == name)) for name, parse in formats.items()),
    ]
    columns = [*_RESPONSE_COLUMNS, "is_object", "place", "vin", "ts", *_SCALAR_SIGNALS]
    normalized_feeds = (
        df.select(*columns, complete_position().alias("position"))
        for df in parsed_feeds
    )
    unsupported_responses = responses.filter(
        provider.isNull() | ~provider.isin(*formats)
    ).select(*_RESPONSE_COLUMNS)

    checks = F.array(
        F.col("is_object").isNotNull(),
        F.col("is_object"),
        F.greatest(
            *(F.col(name).isNotNull() for name in [*_SCALAR_SIGNALS, "position"])
        ),
        F.coalesce("vin", F.lit("")).rlike(VIN_PATTERN),
        F.col("ts").isNotNull(),
        F.lit(False),
    )
    checked_records = materialize(
        reduce(DataFrame.union, normalized_feeds)
        .unionByName(unsupported_responses, allowMissingColumns=True)
        .withColumn("n_passed", (F.array_position(checks, False) - 1).cast("int"))
    )

    order_cols = ["received_at", "is_response", "response_id", "place"]
    latest_values = (
        last_non_null(F.col(name), *order_cols).alias(name)
        for name in [*_SCALAR_SIGNALS, "position"]
    )
    series = (
        checked_records.filter(F.col("n_passed") == len(_REJECT_REASONS))
        .withColumn("is_response", provider != BROKER)
        .groupBy("vin", "ts")
        .agg(
            join_names(F.sort_array(F.collect_set(provider))).alias("providers"),
            *latest_values
        )
        .select("vin", "ts", "providers", *_SCALAR_SIGNALS, "position.*")
    )
    reason = F.get(F.lit(_REJECT_REASONS), F.max("n_passed")).alias("reason")
    return UnifiedFeeds(
        series,
        checked_records.groupBy(*_RESPONSE_COLUMNS).agg(reason).dropna(subset="reason"),
    )
