from types import SimpleNamespace

import pytest

from tests.support import list_relative_files, local, put_files, values
from zonecover.sources.listing import list_files, with_content
from zonecover.sources.tables import Tables
from zonecover.storage.folder import Folder
from zonecover.storage.named_files import write_files
from zonecover.storage.output import Output
from zonecover.storage.scratch import ScratchFolder, get_checkpoint_folder


def test_file_round_trip_preserves_order_and_special_names(spark, tmp_path):
    parts = [("a b/é%20.txt", n, f"{n},") for n in range(25_000)] + [
        ("_x/.empty", 0, "")
    ]
    df = spark.createDataFrame(parts[::-1], ["path", "n", "content"])
    assert write_files(df, tmp_path / "out #1", ["n"]) == 2
    actual = with_content(list_files(spark, tmp_path / "out #1"), tmp_path / "out #1")
    expected_content = "".join(text for _, _, text in parts).encode()
    assert values(actual, "path", "content") == [
        ("_x/.empty", b""),
        ("a b/é%20.txt", expected_content),
    ]


def test_failed_write_preserves_existing_file(spark, tmp_path):
    folder = Folder.at(spark, tmp_path)
    folder.write("a", b"old")
    with pytest.raises(KeyboardInterrupt), folder.create("a") as file:
        file.write(b"half")
        raise KeyboardInterrupt
    assert (list_relative_files(tmp_path), folder.read("a")) == (["a"], b"old")


@pytest.mark.parametrize("name", ["../a", "/a", "a/../../b", ""])
def test_folder_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="inside the folder"):
        Folder.at(spark, tmp_path).write(name, b"")


def test_scratch_folder_deletes_only_files_from_current_run(spark, tmp_path):
    scratch = ScratchFolder(spark, "test")
    external_file = put_files(tmp_path, {"a": b""}) / "a"
    scratch_file = scratch / "a"
    for uri in (f"file:{external_file}", f"{scratch_file}/{'../' * 20}{external_file}"):
        with pytest.raises(Exception, match="not made by this run|not a path inside"):
            scratch.delete(spark.createDataFrame([(uri,)], ["uri"]))
    local(scratch_file).touch()
    scratch.delete(
        spark.createDataFrame([(scratch_file,), (scratch / "already gone",)], ["uri"])
    )
    assert external_file.exists() and not local(scratch_file).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_load_is_visible_only_after_commit(spark, tmp_path):
    output = Output(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        output.read("numbers")
    output.replace("numbers", spark.range(2))
    output.begin().write("numbers", spark.range(10, 12))
    assert values(output.read("numbers"), "id") == [0, 1]

    load = output.begin()
    load.write("numbers", spark.range(2, 3))
    load.commit(full=False)
    assert values(output.read("numbers"), "id") == [0, 1, 2]
    output.replace("numbers", spark.range(7, 8))
    assert values(output.read("numbers"), "id") == [7]


def test_delete_callback_leaves_only_latest_load_for_parquet_readers(spark):
    scratch = ScratchFolder(spark, "test")
    output = Output(spark, scratch / "out", scratch.delete)
    put_files(local(scratch / "out"), {"notes.txt": b""})
    output.replace("numbers", spark.range(2))
    output.begin().write("numbers", spark.range(10, 12))
    output.replace("numbers", spark.range(7, 9))
    for path in (scratch / "out/numbers", *output.locations("numbers")):
        assert values(spark.read.parquet(path), "id") == [7, 8]
    assert list_relative_files(scratch / "out/_loads") == ["3.full", "3.started"]
    assert local(scratch / "out/notes.txt").exists()


def test_reading_tables_does_not_modify_session_config(spark, empty_tables):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Tables(session, empty_tables)["vehicles"].count()
    assert session.conf.getAll == original_conf
