"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging
import re
import tempfile
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from zonecover.session import repartition_across_cluster
from zonecover.storage.folder import Folder, Location

_log = logging.getLogger(__name__)

_LOCAL_MASTER_PATTERN = re.compile(r"local(-cluster)?(\[.*\])?")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder, which is shared by all executors.

    If none is configured, local mode falls back to a temporary folder and other modes raise.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="zonecover-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that executor loss cannot change its contents."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but use Parquet for compression and column pruning."""
    location = ScratchFolder(df.sparkSession, "table") / "rows"
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


class ScratchFolder:
    """A unique folder owned by the current run, whose files are safe to delete."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._folder = Folder.at(
            spark, f"{get_checkpoint_folder(spark)}/{prefix}-{uuid4().hex}"
        )
        self._folder.ensure()

    def __truediv__(self, name: str) -> str:
        return self._folder.uri_of(name)

    def delete(self, files: DataFrame) -> None:
        """Delete the files listed in the ``uri`` column. Fails on any URI outside this folder."""
        folder = self._folder

        def delete_scratch_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for uri in batch["uri"].to_pylist():
                    relative_path = uri.removeprefix(f"{folder.uri}/")
                    if relative_path == uri:
                        raise ValueError(f"{uri} was not made by this run")
                    if folder.info(relative_path).is_file:
                        folder.file_system.delete_file(folder.path_of(relative_path))
                yield batch

        repartition_across_cluster(files.select("uri"), "uri").mapInArrow(
            delete_scratch_files, "uri string"
        ).count()


def output_or_scratch(spark: SparkSession, output: Location | None, prefix: str) -> str:
    """Return ``output`` if provided, otherwise a path in a new scratch folder."""
    if not output:
        output = ScratchFolder(spark, prefix) / "output"
        _log.info("No output folder was given; writing to %s", output)
    return str(output)
