"""Incremental imports read only changed CSV files. The corrupt data is synthetic."""

import os

from tests.support import put_files, values
from zonecover.jobs.folding import fold_upserts
from zonecover.jobs.imports import import_requests
from zonecover.storage.output import Output


def test_reimports_only_when_file_or_selected_column_changes(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"

    def run_import(column=None):
        return values(
            import_requests(spark, input_dir, output_dir, column).rows,
            "map_id",
            "raw_code",
        )

    put_files(
        input_dir,
        {"map_id=1/a.csv": b"CP,DEP\n59000,59", "map_id=2/a.csv": b"CP,DEP\n1000,01"},
    )
    assert run_import() == [(1, "59000"), (2, "1000")]

    # Preserve the size and mtime so the corruption is detected only if the file is read.
    corrupt_file = input_dir / "map_id=1/a.csv"
    original_stat = corrupt_file.stat()
    corrupt_file.write_bytes(b"\xff" * original_stat.st_size)
    os.utime(corrupt_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    put_files(input_dir, {"map_id=2/a.csv": b"CP,DEP\n2000,02"})
    assert run_import() == [(1, "59000"), (2, "2000")]

    fold_upserts(spark, "import-csv", output_dir)
    assert run_import() == [(1, "59000"), (2, "2000")]
    assert [load.number for load in Output(spark, output_dir).loads()] == [3]
    assert run_import("DEP") == [(2, "02")]
