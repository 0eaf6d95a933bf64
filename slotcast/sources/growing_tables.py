"""Incremental tables that are loaded in named batches, with each batch applied exactly once."""

import re
from collections import Counter, deque
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotcast.functions.literals import complex_literal
from slotcast.sources.csv_files import create_csv_writer, read_written_csv
from slotcast.sources.files import Location
from slotcast.sources.workspace import Output, fingerprint, generate_unique_name

# Each segment or partition is a directory, and file system listings scale poorly beyond this many.
MAX_FOLDERS = 100_000
# Readers of an upsert table must finish before this many newer versions are committed.
RETAINED_VERSIONS = 8
# Maximum number of versions that an upsert table's current partitions can be spread across.
MAX_REFERENCED_VERSIONS = 16
_NUMERIC_SUFFIX_PATTERN = re.compile(r"(.*?)(0|[1-9][0-9]{0,17})", re.DOTALL)


def collect_distinct_names(df: DataFrame, expression: str) -> list:
    """Collect the sorted distinct values of an expression used to name directories, such as extracts, runs or days."""
    names = [
        row[0]
        for row in df.selectExpr(expression).distinct().limit(MAX_FOLDERS + 1).collect()
    ]
    if len(names) > MAX_FOLDERS:
        raise ValueError(
            f"{expression} has more than {MAX_FOLDERS} values, too many to store one by one"
        )
    return sorted(names)


class SegmentedTable:
    """A Parquet table made of named segments. Appends are idempotent: an existing segment is skipped."""

    _ELSEWHERE = "_rows.json"

    def __init__(self, location: Location, schema: StructType | str):
        self.location = location
        self.schema = schema

    def has(self, name: str) -> bool:
        return self._piece(name).current() is not None

    def append(self, name: str, df: DataFrame) -> None:
        if not self.has(name):
            self.replace(name, df)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a segment atomically. Readers see the old version until the new one is committed."""
        with self._piece(name).new_version() as version:
            self._writer(df).save(version.path)

    def append_each(self, df: DataFrame, column: str, names: Iterable[str]) -> None:
        """Append one segment per name, containing the rows where ``column`` equals that name.

        All missing segments are written in a single pass, then committed one at a time. Each commit only
        stores a pointer to its data, because moving files on an object store means copying them.
        """
        missing_names = [name for name in dict.fromkeys(names) if not self.has(name)]
        if not missing_names:
            return
        data_dir = self.location / f"rows-{generate_unique_name()}"
        segment_index = F.array_position(
            complex_literal(missing_names, "array<string>"), df[column]
        )
        new_rows_df = df.where(df[column].isin(missing_names)).withColumn(
            "piece", segment_index
        )
        self._writer(new_rows_df).partitionBy("piece").save(data_dir.path)
        written_partitions = {child.name for child in data_dir.children()}
        for index, name in enumerate(missing_names, start=1):
            with self._piece(name).new_version() as version:
                if f"piece={index}" in written_partitions:
                    (version / self._ELSEWHERE).write_json(
                        f"{data_dir.name}/piece={index}"
                    )

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read the named segments, or all committed segments by default."""
        if names is None:
            segments = [
                Output(child)
                for child in self.location.children()
                if child.name.startswith("piece-")
            ]
        else:
            segments = [self._piece(name) for name in dict.fromkeys(names)]
        return self._read(
            [
                self._folder(version).path
                for segment in segments
                if (version := segment.current())
            ]
        )

    def _folder(self, version: Location) -> Location:
        pointer_file = version / self._ELSEWHERE
        return (
            self.location / pointer_file.read_json()
            if pointer_file.exists()
            else version
        )

    def _piece(self, name: str) -> Output:
        slug = re.sub(r"[^A-Za-z0-9]", "_", name)[:48]
        return Output(self.location / f"piece-{slug}-{fingerprint(name)}")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return self.location.spark.read.schema(self.schema).parquet(*paths)


class CsvSegmentedTable(SegmentedTable):
    """A segmented table stored as CSV with a header row. Strings that match a null token are read back as null."""

    schema: StructType

    def __init__(
        self, location: Location, schema: StructType, compression: str = "none"
    ):
        super().__init__(location, schema)
        self._compression = compression

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return create_csv_writer(df).option("compression", self._compression)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        column_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        return read_written_csv(self.location.spark, paths, column_types)


class DeliverySet:
    """A set of batch IDs that stores consecutive numeric suffixes, such as streaming micro-batch IDs, as ranges."""

    def __init__(self, names: Iterable[str] = (), ranges: Iterable[Sequence] = ()):
        self.names = list(names)
        self.ranges = [tuple(id_range) for id_range in ranges]

    def __contains__(self, name: str) -> bool:
        if not (match := _NUMERIC_SUFFIX_PATTERN.fullmatch(name)):
            return name in self.names
        return any(
            prefix == match[1] and first <= int(match[2]) <= last
            for prefix, first, last in self.ranges
        )

    def add(self, name: str) -> None:
        if not (match := _NUMERIC_SUFFIX_PATTERN.fullmatch(name)):
            self.names.append(name)
            return
        prefix, number = match[1], int(match[2])
        mergeable_ranges = [
            r for r in self.ranges if r[0] == prefix and r[1] - 1 <= number <= r[2] + 1
        ]
        bounds = [number, *(bound for r in mergeable_ranges for bound in r[1:])]
        self.ranges = [
            *(r for r in self.ranges if r not in mergeable_ranges),
            (prefix, min(bounds), max(bounds)),
        ]


class UpsertTable:
    """A keyed Parquet table whose upserts rewrite only the affected partitions.

    ``partition_expr`` is an integer SQL expression that is equal for all rows of a key, and ``merge_fn``
    reduces existing rows and updates to one row per key. Each version's manifest records the batches
    applied so far and the version in which each partition was last written.

    Table size depends on the number of keys, not the number of batches. Partitions spread across too many
    versions are *compacted* into the next one. A version *expires* and is deleted once none of the last
    ``retained_versions`` references it. Only versions written by this instance expire; the last versions
    of a previous run are left in place.
    """

    _CONTENTS = "_contents.json"

    def __init__(
        self,
        location: Location,
        schema: str,
        partition_expr: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        retained_versions: int = RETAINED_VERSIONS,
    ):
        if retained_versions < 1:
            raise ValueError("the current version must be kept")
        self._output = Output(location)
        self._schema = schema
        self._partition = partition_expr
        self._combine = merge_fn
        self._written: dict[str, list[str]] = {}
        self._in_use: deque[set[str]] = deque(maxlen=retained_versions)

    def has(self, batch_id: str) -> bool:
        return batch_id in self._contents()[0]

    def read(self) -> DataFrame:
        return self._read(self._contents()[1].values())

    def upsert(
        self,
        batch_id: str,
        updates_df: DataFrame,
        partition_ids: Iterable[int] | None = None,
    ) -> None:
        """Merge ``updates_df`` exactly once per ``batch_id``. Passing its ``partition_ids`` avoids an extra scan."""
        applied_batches, partition_paths = self._contents()
        if batch_id in applied_batches:
            return
        if partition_ids is None:
            partition_ids = (
                collect_distinct_names(updates_df, self._partition)
                if partition_paths
                else []
            )
        affected_paths = {
            partition_paths[name]
            for name in (f"part={part_id}" for part_id in partition_ids)
            if name in partition_paths
        }
        merged_df = self._combine(
            self._read(affected_paths).unionByName(updates_df, allowMissingColumns=True)
        )
        if paths_to_compact := _select_partitions_to_compact(
            set(partition_paths.values()) - affected_paths
        ):
            merged_df = merged_df.unionByName(self._read(paths_to_compact))
        with self._output.new_version() as version:
            merged_df.withColumn("part", F.expr(self._partition)).write.partitionBy(
                "part"
            ).parquet(version.path)
            written_partitions = [
                child.name
                for child in version.children()
                if child.name.startswith("part=")
            ]
            partition_paths |= {
                name: f"{version.name}/{name}" for name in written_partitions
            }
            applied_batches.add(batch_id)
            (version / self._CONTENTS).write_json(
                {"deliveries": vars(applied_batches), "partitions": partition_paths}
            )
        self._written[version.name] = [
            partition_paths[name] for name in written_partitions
        ]
        self._in_use.append({version.name, *partition_paths.values()})
        self._expire()

    def _expire(self) -> None:
        referenced_paths = set().union(*self._in_use)
        for version, paths in list(self._written.items()):
            self._written[version] = [
                path for path in paths if path in referenced_paths
            ]
            expired_paths = [path for path in paths if path not in referenced_paths]
            if version not in referenced_paths and not self._written[version]:
                del self._written[version]
                expired_paths = [version]
            for path in expired_paths:
                (self._output.location / path).remove()

    def _contents(self) -> tuple[DeliverySet, dict[str, str]]:
        if not (version := self._output.current()):
            return DeliverySet(), {}
        manifest = (version / self._CONTENTS).read_json()
        return DeliverySet(**manifest["deliveries"]), manifest["partitions"]

    def _read(self, paths: Iterable[str]) -> DataFrame:
        location = self._output.location
        return location.spark.read.schema(self._schema).parquet(
            *((location / name).path for name in sorted(paths))
        )


def _select_partitions_to_compact(paths: set[str]) -> list[str]:
    """If ``paths`` span too many versions, return those in the half of the versions with the fewest partitions."""
    partition_counts = Counter(path.partition("/")[0] for path in sorted(paths))
    if len(partition_counts) < MAX_REFERENCED_VERSIONS:
        return []
    largest_versions = {
        version
        for version, _ in partition_counts.most_common(MAX_REFERENCED_VERSIONS // 2)
    }
    return [path for path in paths if path.partition("/")[0] not in largest_versions]
