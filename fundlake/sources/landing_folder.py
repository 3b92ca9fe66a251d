"""A Spark data source for a folder of statement files that may have any name and size.

Spark's own file sources leave out empty files and names that begin with
``_`` or ``.``.  Both may be statements, or must at least be reported.  This
source lists the folder itself, and tasks read the files, a number of bytes
at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timezone

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "file_path string, modified_at timestamp_ntz, content string"
#: A task reads files of about this size together, and no more than this many.
TASK_BYTES, TASK_FILES = 64 << 20, 2000


def storage_of(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it, of a local path or a URI such as hdfs:// or s3://."""
    if re.match(r"(file:)?/", path):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)
    return fs.FileSystem.from_uri(path)


@dataclass
class Files(InputPartition):
    """(path, time of last change) of the files of one task."""

    files: list


class _Reader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[Files]:
        storage, path = storage_of(self.folder)
        found = [f for f in storage.get_file_info(fs.FileSelector(path)) if f.type == fs.FileType.File]
        tasks, held = [Files([])], 0
        for file in sorted(found, key=lambda f: f.path):
            if held + file.size > TASK_BYTES and held or len(tasks[-1].files) == TASK_FILES:
                tasks.append(Files([]))
                held = 0
            tasks[-1].files.append((file.path, file.mtime.astimezone(timezone.utc).replace(tzinfo=None)))
            held += file.size
        return tasks

    def read(self, partition: Files) -> Iterator[tuple]:
        storage, _ = storage_of(self.folder)
        for path, modified_at in partition.files:
            with storage.open_input_stream(path) as file:
                yield path, modified_at, file.read().decode("utf-8", "replace")


class LandingFolder(DataSource):
    """``spark.read.format("landing_folder").load(folder)``: one row for each file directly in ``folder``."""

    @classmethod
    def name(cls) -> str:
        return "landing_folder"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options["path"])
