"""An incrementally refreshed copy of a metric extract, bucketed by placement ID.

The copy consists of *segments* and a manifest of their source files. A refresh writes the new files as a new
segment with its own hot keys, and compacts into it every earlier segment that is less than twice its size.
So n equal-sized batches leave at most log2(n) + 1 segments, and each row is rewritten about that many times.
Joins do not require a refresh: files missing from the copy are read from the extract, and only those are shuffled.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from slotcast.operators.joins import skew_join
from slotcast.sources.buckets import BucketedRows
from slotcast.sources.files import (
    Location,
    list_input_files,
    is_simple_scan,
    fits_broadcast_threshold,
)
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import Output, Workspace, materialize

log = logging.getLogger(__name__)

BUCKET_KEY = "frozen_placement_id"
_SEGMENTS, _FILES = "_segments.json", "files"


@dataclass(frozen=True)
class BucketedExtract:
    """A full extract: its bucketed ``segments``, oldest first, plus any ``late`` rows not yet in a segment."""

    segments: Sequence[BucketedRows]
    late: DataFrame | None = None

    def join(
        self,
        lookup_df: DataFrame,
        spread_by: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Inner join with ``lookup_df``. All segments have the same bucket count, so it is shuffled only once."""
        lookup_df = (
            lookup_df
            if fits_broadcast_threshold(lookup_df) or is_simple_scan(lookup_df)
            else materialize(lookup_df)
        )
        joined_dfs = [
            segment.join(lookup_df, spread_by, transform) for segment in self.segments
        ]
        if self.late is not None:
            # Materialize the late rows so that hot key detection is based on their own size.
            late_df = materialize(self.late)
            transformed_df = transform(late_df) if transform else late_df
            joined_dfs.append(
                skew_join(
                    transformed_df,
                    lookup_df,
                    BUCKET_KEY,
                    spread_by=spread_by,
                    keys_from=late_df,
                )
            )
        return reduce(DataFrame.unionByName, joined_dfs)


class _Segment(NamedTuple):
    """Segment metadata: the ``version`` that wrote it and the ``size`` of its source files in bytes."""

    version: str
    size: int


class _Files(NamedTuple):
    """A file manifest (``table``) with its file count, total bytes and earliest modification time in microseconds."""

    table: DataFrame
    number: int
    size: int
    oldest: int

    @classmethod
    def of(cls, manifest_df: DataFrame) -> "_Files":
        stats_df = manifest_df.selectExpr(
            "count(*)", "coalesce(sum(file_size), 0)", "coalesce(min(written), 0)"
        )
        return cls(manifest_df, *stats_df.first())

    @classmethod
    def under(cls, location: Location) -> "_Files":
        listing_df = location.spark.read.format("binaryFile").load(location.path)
        mtime_expr = "unix_micros(_metadata.file_modification_time) AS written"
        return cls.of(
            listing_df.selectExpr(
                "_metadata.file_path", "_metadata.file_size", mtime_expr
            )
        )


def read_bucketed_metrics(
    extracts: Extracts, workspace: Workspace | None, name: str
) -> BucketedExtract | None:
    """Read an up-to-date metric extract via the workspace's bucketed copy. Return None if there is no valid copy."""
    output = workspace and workspace.output(f"buckets/{name}")
    if not (output and output.current()):
        return None
    source = extracts.locate(name)
    segments, new_files = _diff_source_files(output, source, _Files.under(source))
    if not segments:
        return None
    return BucketedExtract(
        _read_segments(output, segments),
        _read_extract_files(extracts, name, new_files) if new_files.number else None,
    )


def sync_bucketed_extract(
    extracts: Extracts, workspace: Workspace, name: str, num_buckets: int | None = None
) -> BucketedExtract:
    """Incrementally refresh the workspace's bucketed copy of a metric extract, reading only new source files.

    ``num_buckets`` only takes effect on a full rewrite, which happens before the data has doubled in size.
    """
    output = workspace.output(f"buckets/{name}")
    source = extracts.locate(name)
    source_files = _Files.under(source)
    segments, new_files = _diff_source_files(output, source, source_files)
    if new_files.number or not segments:
        df = _read_extract_files(extracts, name, new_files)
        size = new_files.size
        while segments and segments[-1].size < 2 * size:
            (last_segment,) = _read_segments(output, segments[-1:])
            df = df.union(last_segment.others).union(last_segment.busy)
            size = size + segments.pop().size
        if segments:
            num_buckets = BucketedRows.bucket_count(
                output.location / segments[0].version
            )
        with output.new_version() as version:
            BucketedRows.write(df, BUCKET_KEY, version, num_buckets)
            source_files.table.write.parquet((version / _FILES).path)
            segments.append(_Segment(version.name, size))
            (version / _SEGMENTS).write_json(segments)
    return BucketedExtract(_read_segments(output, segments))


def _diff_source_files(
    output: Output, source: Location, files: _Files
) -> tuple[list[_Segment], _Files]:
    """Return the segments that are still valid (all or none) and the ``files`` they do not cover."""
    if not (version := output.current()):
        return [], files
    manifest_df = source.spark.read.schema(files.table.schema).parquet(
        (version / _FILES).path
    )
    new_files = _Files.of(
        files.table.join(manifest_df, manifest_df.columns, "left_anti")
    )
    # CSV line numbers may be derived from the order of all files, so a new file can renumber existing rows.
    if files.number - new_files.number < manifest_df.count() or (
        new_files.number and source.name.endswith(".csv")
    ):
        log.warning(
            "files of %s have changed or gone since %s was made, so it is not used",
            source,
            version,
        )
        return [], files
    return [
        _Segment(*segment) for segment in (version / _SEGMENTS).read_json()
    ], new_files


def _read_segments(output: Output, segments: Sequence[_Segment]) -> list[BucketedRows]:
    return [
        BucketedRows.read(output.location / segment.version) for segment in segments
    ]


def _read_extract_files(extracts: Extracts, name: str, files: _Files) -> DataFrame:
    """Read only the given files, ignoring any that arrived after the listing. Older files are never opened."""
    df = extracts.read(name)
    if len(list_input_files(df)) == files.number or extracts.locate(name).name.endswith(
        ".csv"
    ):
        return df
    recent_df = df.where(
        f"_metadata.file_modification_time >= timestamp_micros({files.oldest})"
    )
    with_path_df = recent_df.select("*", "_metadata.file_path")
    return skew_join(
        with_path_df, materialize(files.table.select("file_path")), "file_path"
    ).select(*df.columns)
