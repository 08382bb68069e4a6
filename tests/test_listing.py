"""Listing a folder with many subfolders is paginated and distributed across tasks."""

import tracemalloc

import pytest

from tests.support import put_files, stages_run, values
from zonecover.sources import listing
from zonecover.sources.listing import list_files_in_subfolders, list_files
from zonecover.storage.folder import Folder

FILE_TREE = {f"v{n} é%/day={day}/a.json": b"x" * n for n in range(40) for day in (1, 2)}
FILE_TREE |= {
    "top.json": b"",
    **{f"v0 é%/day=1/wide/{n}/b.json": b"" for n in range(20)},
}


def expected_file_sizes(path_filter=lambda path: True) -> list[tuple[str, int]]:
    return sorted(
        (path, len(content)) for path, content in FILE_TREE.items() if path_filter(path)
    )


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    return put_files(
        tmp_path_factory.mktemp("tree"), FILE_TREE | {"_unfinished/draft": b""}
    )


def test_wide_tree_is_listed_in_parallel_at_every_depth(spark, tree, monkeypatch):
    monkeypatch.setattr(listing, "FOLDERS_PER_WALK", 3)
    with stages_run(spark) as stages:
        files = list_files(spark, tree)
    assert values(files, "path", "n_bytes") == expected_file_sizes()
    assert (
        sum(
            stage.numTasks() > 1 and stage.shuffleReadRecords() >= 20
            for stage in stages
        )
        == 2
    )


def test_remote_listing_is_paginated(spark, tree, monkeypatch):
    page_sizes, original_write = [], Folder.write

    def write_spy(folder, name, content):
        page_sizes.append(len(content.split(b"/")))
        original_write(folder, name, content)

    monkeypatch.setattr(listing, "PAGE_NAMES", 7)
    monkeypatch.setattr(Folder, "is_mounted", False)
    monkeypatch.setattr(Folder, "write", write_spy)
    files = list_files(
        spark, tree, lambda path: "day=2" not in path and "v3 " not in path
    )
    assert page_sizes == [7] * 5 + [5]
    assert values(files, "path", "n_bytes") == expected_file_sizes(
        lambda p: "day=2" not in p and "v3 " not in p
    )
    assert list_files(spark, tree / "absent").isEmpty()


def test_walk_uses_bounded_memory(tmp_path):
    for i in range(5000):
        (tmp_path / f"{i:0200}").mkdir()
    walk = listing._walk(Folder(f"file:{tmp_path}"), "", None, 10)
    tracemalloc.start()
    n_deferred = sum(1 for _ in walk)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_deferred == 4990 and peak_bytes < 100_000


def test_lists_only_requested_subfolders(spark, tree):
    subfolders = spark.createDataFrame(
        [("v1 é%/day=2",), ("v2 é%",), ("absent/day=1",)], ["path"]
    )
    expected = expected_file_sizes(lambda path: path.startswith(("v1 é%/day=2", "v2 ")))
    assert (
        values(list_files_in_subfolders(subfolders, tree), "path", "n_bytes")
        == expected
    )
