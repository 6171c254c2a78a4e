"""Dataset folders as file listings, read by tasks.

Spark's own file sources skip empty files and names that start with '_' or '.'.
The ``file_tree`` source lists every file.  Folders are listed in tasks, one for each
folder right below the given one.  Contents are read afterwards, spread over all
executors, and only where they are needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from billfold.sources.files import SplitNotFound
from billfold.sources.paths import FOLDERS, Folders


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri``, and the path in it."""
    system, path = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
    return system, path.rstrip("/")


class _Folder(InputPartition):
    def __init__(self, path: str, deep: bool):
        super().__init__(path)
        self.deep = deep


class _TreeReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.uri = options["path"]

    def partitions(self) -> list[_Folder]:
        system, root = open_folder(self.uri)
        below = system.get_file_info(fs.FileSelector(root))
        return [_Folder(root, False), *(_Folder(x.path, True) for x in below if x.type == fs.FileType.Directory)]

    def read(self, partition: _Folder) -> Iterator[tuple]:
        system, root = open_folder(self.uri)
        folders = [partition.value]
        while folders:
            for found in system.get_file_info(fs.FileSelector(folders.pop())):
                if found.type == fs.FileType.File:
                    yield found.path[len(root) + 1 :], found.mtime, found.size
                elif partition.deep:
                    folders.append(found.path)


class FileTree(DataSource):
    """Every file below a folder: its path relative to the folder, modified_at and length."""

    @classmethod
    def name(cls) -> str:
        return "file_tree"

    def schema(self) -> str:
        return "path string, modified_at timestamp, length long"

    def reader(self, schema) -> DataSourceReader:
        return _TreeReader(self.options)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    spark.dataSource.register(FileTree)
    return spark.read.format("file_tree").load(folder)


def with_content(files: DataFrame, folder: str) -> DataFrame:
    """Add the bytes of each listed file (column path, relative to ``folder``)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        for batch in batches:
            for i, path in enumerate(batch.column("path").to_pylist()):
                with system.open_input_stream(f"{root}/{path}") as file:
                    content = pa.array([file.read()], pa.binary())
                yield pa.record_batch([*batch.slice(i, 1).columns, content], [*batch.schema.names, "content"])

    schema = ", ".join(f"{name} {kind}" for name, kind in files.dtypes)
    # Names are short and files may be large: as many tasks as the cluster runs at once.
    spread = files.repartition(files.sparkSession.sparkContext.defaultParallelism, "path")
    return spread.mapInArrow(read, f"{schema}, content binary")


def folders_of(root: str, split: str) -> Folders:
    """Where a split keeps images, labels and box files; None for a kind without a folder of its own."""
    system, path = open_folder(root)

    def there(folder: str) -> bool:
        return system.get_file_info(folder).type == fs.FileType.Directory

    if not there(f"{path}/{split}"):
        raise SplitNotFound(f"split not found: {split}")
    return Folders(*(name if there(f"{path}/{split}/{name}") else None for name in FOLDERS))
