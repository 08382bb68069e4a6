"""Track the event IDs a stream has seen in order to deduplicate redeliveries of any age.

Spark's built-in deduplication keeps one state row per message. Event IDs are log offsets, so
bitmaps hold the same information in just over one bit per message. Each micro-batch writes its own
bitmaps and checks only those of earlier batches, so replaying it after a restart is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecover.operators import id_sets
from zonecover.storage.batches import BatchStore
from zonecover.storage.folder import Delete, Location
from zonecover.storage.scratch import materialize

SEEN_BEFORE = "seen_before"

# Number of batches merged at each level of tiered compaction. A million batches then need at
# most 75 folders, and each ID is rewritten at most five times.
FOLD_WIDTH = 16


class SeenIdStore:
    """Stores one stream's event IDs. Files superseded by compaction are passed to ``delete``."""

    def __init__(
        self, spark: SparkSession, folder: Location, delete: Delete | None = None
    ):
        self._stored = BatchStore(spark, folder, id_sets.BLOCKS_SCHEMA, "block")
        self._delete = delete

    def mark(self, deliveries: DataFrame, batch_id: int) -> DataFrame:
        """Record a batch's IDs and add a ``seen_before`` flag for those found in earlier batches.

        Only the bitmaps of redelivered IDs are joined back, so the deliveries are not shuffled.
        """
        if batch_id == 0:
            self._stored.write(
                id_sets.pack_bitmap_blocks(id_sets.build_bitmap_words(deliveries)),
                batch_id,
            )
            return deliveries.withColumn(SEEN_BEFORE, F.lit(False))
        incoming_bitmaps = materialize(id_sets.build_bitmap_words(deliveries))
        self._stored.write(id_sets.pack_bitmap_blocks(incoming_bitmaps), batch_id)
        self._fold_before(batch_id)
        duplicate_bitmaps = id_sets.intersect_bitmaps(
            self._stored.read(last=batch_id - 1), incoming_bitmaps
        )
        return id_sets.with_membership(deliveries, duplicate_bitmaps, SEEN_BEFORE)

    def _fold_before(self, batch_id: int) -> None:
        n_batches = 1
        while batch_id % (n_batches * FOLD_WIDTH) == 0:
            n_batches *= FOLD_WIDTH
        if n_batches > 1:
            self._stored.fold(_merge_id_blocks, self._delete, batch_id - n_batches)


def _merge_id_blocks(blocks: DataFrame) -> DataFrame:
    return id_sets.pack_bitmap_blocks(id_sets.unpack_bitmap_blocks(blocks))
