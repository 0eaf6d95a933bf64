"""Versioned storage for job outputs.

An output is a directory of timestamped versions, and a version is committed only once it has the
finished marker. Interrupted writes are therefore never read, and reruns never duplicate rows. An
output is replaced by adding a version: data from earlier runs is never overwritten or deleted.
"""

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from slotcast.session import get_shared_dir
from slotcast.sources.files import Location

log = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"
REPORT_FILE = "_report.json"
_VERSION_PATTERN = re.compile(r"v(\d{8})-")
_SCOPED_SCRATCH_DIRS: ContextVar[list[Location]] = ContextVar("scoped_scratch")
_SCRATCH_DIR_BY_DF: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def is_finished(version: Location) -> bool:
    return (version / FINISHED_MARKER).exists()


def generate_unique_name() -> str:
    """Return a directory name made of the current UTC timestamp and a random suffix."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:12]}"


def fingerprint(text: str) -> str:
    """Return a short hash of ``text`` for use in directory names."""
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def write_table(
    df: DataFrame, location: Location, options: Mapping[str, Any] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to a new directory with the given writer ``options``, and read it back."""
    df.write.options(**options or {}).parquet(location.path)
    return df.sparkSession.read.schema(df.schema).parquet(location.path)


def create_scratch_dir(spark: SparkSession) -> Location:
    """Create a scratch directory under the shared directory.

    It is deleted when the application exits or the enclosing :func:`scratch_scope` ends.
    """
    scratch_dir = (
        Location(spark, get_shared_dir(spark))
        / "slotcast-scratch"
        / generate_unique_name()
    )
    scratch_dir.make_folder()
    scratch_dir.remove_on_exit()
    _SCOPED_SCRATCH_DIRS.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block when it exits, so they don't accumulate in a loop."""
    scratch_dirs: list[Location] = []
    token = _SCOPED_SCRATCH_DIRS.set(scratch_dirs)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_DIRS.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def materialize(df: DataFrame, options: Mapping[str, Any] | None = None) -> DataFrame:
    """Write ``df`` to a table in a new scratch directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives Spark size statistics.
    """
    scratch_dir = create_scratch_dir(df.sparkSession)
    materialized_df = write_table(df, scratch_dir / "table", options)
    _SCRATCH_DIR_BY_DF[materialized_df] = scratch_dir
    return materialized_df


def drop_scratch_tables(*dfs: DataFrame) -> None:
    """Delete tables returned by :func:`materialize` that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if scratch_dir := _SCRATCH_DIR_BY_DF.pop(df, None):
            scratch_dir.remove()


def write_report(version: Location, **metrics: Any) -> None:
    """Log an output's metrics and save them as JSON in its version directory."""
    log.info("%s: %s", version, metrics)
    (version / REPORT_FILE).write_json(metrics)


class Output:
    """A named, versioned job output: a table, a report or a model."""

    def __init__(self, location: Location):
        self.location = location

    def current(self) -> Location | None:
        """Return the latest finished version, or ``None`` if there is none."""
        return next(filter(is_finished, reversed(self.versions())), None)

    def require(self) -> Location:
        """Return the latest finished version, or the location itself if it points to a finished version."""
        version = self.current() or self.location
        if not is_finished(version):
            raise FileNotFoundError(f"nothing finished is saved in {self.location}")
        return version

    @contextmanager
    def new_version(self, resume: Sequence[str] | None = None) -> Iterator[Location]:
        """Yield a version directory to write to, and commit it if the block exits without an error.

        ``resume`` lists the parts of a version that is written incrementally. If an interrupted run
        left the latest version unfinished with the same parts, that version is resumed.
        """
        versions = self.versions()
        suffix = "" if resume is None else f"-{fingerprint(json.dumps(list(resume)))}"
        if (
            suffix
            and versions
            and versions[-1].name.endswith(suffix)
            and not is_finished(versions[-1])
        ):
            version = versions[-1]
        else:
            version_number = (
                int(_VERSION_PATTERN.match(versions[-1].name)[1]) + 1 if versions else 1
            )
            version = (
                self.location
                / f"v{version_number:08d}-{generate_unique_name()}{suffix}"
            )
        yield version
        (version / FINISHED_MARKER).touch()

    def read(self) -> DataFrame:
        return self.location.spark.read.parquet(self.require().path)

    def write(
        self, df: DataFrame, *observations: Observation, **metrics: Any
    ) -> DataFrame:
        """Write ``df`` as a new version and report its shape, ``metrics`` and the values of ``observations``."""
        row_count_observation = Observation()
        with self.new_version() as version:
            written_df = write_table(
                df.observe(row_count_observation, F.expr("count(*) AS rows")), version
            )
            observed_metrics = {
                name: value
                for observation in (*observations, row_count_observation)
                for name, value in observation.get.items()
            }
            write_report(
                version, **metrics, **observed_metrics, columns=len(df.columns)
            )
        return written_df

    def versions(self) -> list[Location]:
        return [
            child
            for child in self.location.children()
            if _VERSION_PATTERN.match(child.name)
        ]


class Workspace:
    """The directory that holds a job's outputs. Jobs that share a directory reuse each other's outputs.

    Defaults to the ``spark.slotcast.workDir`` session setting. If that is also unset, a new
    directory under ``spark.checkpoint.dir`` is used and the job starts from scratch.
    """

    def __init__(self, spark: SparkSession, work_dir: str | None = None):
        self.spark = spark
        if work_dir := work_dir or spark.conf.get("spark.slotcast.workDir", None):
            self.location = Location(spark, str(work_dir))
        else:
            self.location = (
                Location(spark, get_shared_dir(spark))
                / "slotcast-runs"
                / generate_unique_name()
            )
            log.info("results go to %s", self.location)

    def __truediv__(self, name: str) -> Location:
        return self.location / name

    def output(self, name: str) -> Output:
        return Output(self / name)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the output at ``path``, or plain Parquet if the path is not versioned."""
    output = Output(Location(spark, path))
    return output.read() if output.versions() else spark.read.parquet(path)
