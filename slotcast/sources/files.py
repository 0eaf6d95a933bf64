"""Path utilities for any file system Spark supports: HDFS, object stores or local disk."""

import json
from collections.abc import Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, for listings, marker files and small JSON metadata. Data I/O goes through Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def url(self) -> str:
        """The fully qualified URI, including the scheme, which resolves identically on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    @property
    def changed(self) -> int:
        """The modification time in milliseconds. For a directory, this is when its listing last changed."""
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._file_system.getFileStatus(self._hadoop_path).isDirectory()

    def children(self) -> list["Location"]:
        """Return the directory's entries sorted by name, or an empty list if it does not exist."""
        if not self.exists():
            return []
        names = [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        ]
        return [self / name for name in sorted(names)]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
        self._file_system.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Mark this path for deletion when the application exits."""
        self._file_system.deleteOnExit(self._hadoop_path)

    def touch(self) -> None:
        self._file_system.create(self._hadoop_path).close()

    def write_bytes(self, content: bytes) -> None:
        with closing(self._file_system.create(self._hadoop_path)) as stream:
            stream.write(content)

    def write_json(self, value: Any, indent: int | None = 2) -> None:
        self.write_bytes(json.dumps(value, indent=indent).encode())

    def read_json(self) -> Any:
        if not self.exists():
            raise FileNotFoundError(f"{self} does not exist")
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())

    def lacking_parquet_columns(self, columns: Iterable[str]) -> list[str]:
        """Return the ``columns`` that are missing from this Parquet file's footer schema."""
        with self._parquet_reader() as reader:
            schema = reader.getFileMetaData().getSchema()
            return [column for column in columns if not schema.containsField(column)]

    def parquet_row_groups(self) -> int:
        """Return the number of row groups in this Parquet file, which is its maximum read parallelism."""
        with self._parquet_reader() as reader:
            return reader.getRowGroups().size()

    def _parquet_reader(self):
        input_file_cls = self._java("org.apache.parquet.hadoop.util.HadoopInputFile")
        input_file = input_file_cls.fromPath(
            self._hadoop_path, self.spark._jsc.hadoopConfiguration()
        )
        return closing(
            self._java("org.apache.parquet.hadoop.ParquetFileReader").open(input_file)
        )

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def list_input_files(rows: DataFrame) -> Sequence[str]:
    """Return the input files of ``rows``. The list stays in the JVM, since a large table can have millions."""
    return rows._jdf.inputFiles()


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of all inputs of ``rows``, according to Spark's file listing."""
    return sum(
        int(leaf.computeStats().sizeInBytes()) for leaf in _get_plan_leaves(rows)
    )


def file_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the file-based inputs of ``rows``. Spark only estimates other sources."""
    file_relations = (
        leaf for leaf in _get_plan_leaves(rows) if leaf.nodeName() == "LogicalRelation"
    )
    return sum(
        int(relation.computeStats().sizeInBytes()) for relation in file_relations
    )


def fits_broadcast_threshold(rows: DataFrame, shared_by: int = 1) -> bool:
    """Return whether the input size of ``rows``, split across ``shared_by`` tasks, fits the broadcast threshold."""
    return (
        get_input_bytes(rows)
        <= shared_by * rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_simple_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` only projects and filters one table, so rescanning is as cheap as reading a copy."""
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().isEmpty()


def _get_plan_leaves(rows: DataFrame) -> list:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]
