"""File-level access to shared storage, for cases that Spark's readers and writers do not cover."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import cached_property
from posixpath import dirname
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

Location = str | os.PathLike

# The library never deletes user data. Jobs pass obsolete files to this callback in column ``uri``.
Delete = Callable[[DataFrame], None]

# In-progress writes are staged here. Spark's readers skip folders that start with an underscore.
STAGING_DIR = "_unfinished"

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Entry(NamedTuple):
    """A file or subfolder, identified by its relative path. Subfolders have no size."""

    path: str
    n_bytes: int | None = None
    modified_ns: int | None = None


def in_hadoop(spark: SparkSession, location: Location) -> tuple[JavaObject, JavaObject]:
    """Resolve ``location`` to a Hadoop file system and path, as Spark would."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class Folder:
    """A folder at a fully qualified URI. It is serializable, so tasks can use it directly."""

    def __init__(self, uri: str):
        self.uri = uri.rstrip("/")

    @classmethod
    def at(cls, spark: SparkSession, location: Location) -> "Folder":
        """Return the folder at ``location``, resolved against Spark's default file system."""
        file_system, path = in_hadoop(spark, location)
        return cls(file_system.makeQualified(path).toString())

    def __reduce__(self):
        return Folder, (self.uri,)

    def uri_of(self, name: str) -> str:
        """Return the URI of a file or subfolder."""
        return f"{self.uri}/{_validate_relative_path(name)}"

    def info(self, name: str) -> fs.FileInfo:
        """Return an entry's type (``NotFound`` if it is missing), size and modification time."""
        return self.file_system.get_file_info(self.path_of(name))

    def exists(self, name: str) -> bool:
        return self.info(name).type != fs.FileType.NotFound

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        entries = self.file_system.get_file_info(
            fs.FileSelector(self.path, allow_not_found=True)
        )
        return sorted(
            entry.base_name for entry in entries if entry.base_name != STAGING_DIR
        )

    def entries(self, name: str) -> Iterator[Entry]:
        """Yield the direct children of a subfolder, or of this folder if ``name`` is ``""``.

        If ``name`` is a file, yield only that file. Mounted folders are listed lazily, so their
        entries are never all loaded at once.
        """
        path, prefix = (self.path_of(name), f"{name}/") if name else (self.path, "")
        path_info = self.file_system.get_file_info(path)
        if path_info.is_file:
            yield Entry(name, path_info.size, path_info.mtime_ns)
        elif not self.is_mounted:
            for info in self.file_system.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            ):
                size = info.size if info.is_file else None
                yield Entry(prefix + info.base_name, size, info.mtime_ns)
        elif path_info.type != fs.FileType.NotFound:
            with os.scandir(path) as dir_entries:
                for entry in dir_entries:
                    with suppress(FileNotFoundError):
                        stat_result = entry.stat()
                        size = None if entry.is_dir() else stat_result.st_size
                        yield Entry(prefix + entry.name, size, stat_result.st_mtime_ns)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self.file_system.open_input_file(self.path_of(name))

    def read(self, name: str) -> bytes:
        with self.open(name) as file:
            return file.read()

    def ensure(self) -> None:
        """Create the folder if it does not exist."""
        self.file_system.create_dir(self.path)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically by staging it and moving it into place on success."""
        target = self.path_of(name)
        staging_path = self.path_of(f"{STAGING_DIR}/{uuid4().hex}")
        self.file_system.create_dir(dirname(staging_path))
        file = self.file_system.open_output_stream(staging_path, compression=None)
        try:
            with file:
                yield file
        except BaseException:
            self.file_system.delete_file(staging_path)
            raise
        self.file_system.create_dir(dirname(target))
        self.file_system.move(staging_path, target)

    def write(self, name: str, content: bytes) -> None:
        with self.create(name) as file:
            file.write(content)

    def path_of(self, name: str) -> str:
        """Return an entry's path in the format that ``file_system`` expects."""
        return f"{self.path}/{_validate_relative_path(name)}"

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is on a mounted file system, such as a local disk or network drive."""
        return self.uri.startswith("file:")

    @property
    def file_system(self) -> fs.FileSystem:
        return self._connection[0]

    @property
    def path(self) -> str:
        return self._connection[1]

    @cached_property
    def _connection(self) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = self.uri.partition(":")
        scheme = _ARROW_SCHEMES.get(scheme, scheme)
        return fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def _validate_relative_path(name: str) -> str:
    if {"", ".", ".."} & set(name.split("/")):
        raise ValueError(f"{name!r} is not a path inside the folder")
    return name
