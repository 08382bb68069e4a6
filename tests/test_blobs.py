import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from zonecover.sources.blobs import iter_batch_rows
from zonecover.sources.uploads import files_in_table


def test_files_in_table_limits_arrow_batch_size(spark):
    def iter_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})

    content_col = (
        F.rpad(F.col("id").cast("string"), 10_000, "x")
        .cast("binary")
        .alias("file_bytes")
    )
    files_df = files_in_table(
        spark.newSession().range(3000, numPartitions=1).select(content_col)
    )
    batch_sizes = files_df.mapInArrow(
        iter_batch_sizes, "n_rows long, n_bytes long"
    ).collect()
    assert sum(batch.n_rows for batch in batch_sizes) == 3000
    assert max(batch.n_bytes for batch in batch_sizes) < 4 << 20


def test_iter_batch_rows_does_not_copy_entire_batch():
    batch = pa.record_batch({"n": range(2001), "content": [bytes(10_000)] * 2001})
    tracemalloc.start()
    try:
        assert [row["n"] for row in iter_batch_rows([batch])] == list(range(2001))
        assert tracemalloc.get_traced_memory()[1] < batch.nbytes / 10
    finally:
        tracemalloc.stop()
