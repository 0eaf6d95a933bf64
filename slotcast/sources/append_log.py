"""An append-only table for streaming output, whose maintenance cost does not grow with the number of batches.

Each batch is written as a *segment* and is committed when a new version's manifest lists it. Small segments are
compacted in tiers, by default eight of one tier into one of the next, so a row is rewritten only a logarithmic number
of times. A segment that reaches the size threshold is *sealed* and never rewritten. Full lists of sealed segments move
to a linked list of manifest *pages*, which keeps each version's manifest small.
"""

import math
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from slotcast.sources.files import Location, get_input_bytes
from slotcast.sources.growing_tables import RETAINED_VERSIONS, DeliverySet
from slotcast.sources.workspace import Output, generate_unique_name

_CONTENTS = "_contents.json"


@dataclass(frozen=True)
class CompactionPolicy:
    """Compaction and retention settings for an :class:`AppendLog`.

    A tier is compacted once it has ``fan_in`` segments. Segments of at least ``sealed_bytes`` are sealed instead,
    and a manifest page is written once ``page_segments`` of them accumulate. Only ``kept_versions`` versions are
    retained, so a reader must finish within that many appends.
    """

    fan_in: int = 8
    sealed_bytes: int = 128 * 2**20
    page_segments: int = 256
    kept_versions: int = RETAINED_VERSIONS

    def __post_init__(self):
        if (
            self.fan_in < 2
            or min(self.sealed_bytes, self.page_segments, self.kept_versions) < 1
        ):
            raise ValueError(
                f"a merge needs at least two segments, and all other limits must be positive: {self}"
            )


class _Segment(NamedTuple):
    name: str
    size: int
    tier: int


@dataclass
class _Contents:
    deliveries: DeliverySet = field(default_factory=DeliverySet)
    unsealed: list[_Segment] = field(default_factory=list)
    sealed: list[str] = field(default_factory=list)
    page: str | None = None

    def save(self, version: Location) -> None:
        (version / _CONTENTS).write_json(
            vars(self) | {"deliveries": vars(self.deliveries)}, indent=None
        )

    @classmethod
    def load(cls, version: Location) -> "_Contents":
        manifest = (version / _CONTENTS).read_json()
        unsealed = [_Segment(*segment) for segment in manifest["unsealed"]]
        return cls(
            DeliverySet(**manifest["deliveries"]),
            unsealed,
            manifest["sealed"],
            manifest["page"],
        )


class AppendLog:
    """A single-writer Parquet table with idempotent appends, keyed by batch ID. Row order is not preserved.

    Only versions and compacted segments written by this instance expire; files from earlier runs are retained.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        compaction: CompactionPolicy = CompactionPolicy(),
    ):
        if any(child.name.startswith("piece-") for child in location.children()):
            raise ValueError(
                f"{location} holds a table of pieces, which a log cannot continue; take a new folder"
            )
        self._location = location
        self._schema = schema
        self._compaction = compaction
        self._own_version: Location | None = None
        self._own_segments: set[str] = set()
        self._superseded: deque[list[Location]] = deque()

    def append(self, batch_id: str, df: DataFrame) -> None:
        """Atomically append ``df``, unless ``batch_id`` has already been committed."""
        manifest = self._contents()
        if batch_id in manifest.deliveries:
            return
        replaced_names = self._compact(manifest)
        manifest.unsealed.append(self._write(df, tier=0))
        manifest.deliveries.add(batch_id)
        with Output(self._location).new_version() as version:
            manifest.save(version)

        superseded = [
            self._location / name
            for name in replaced_names
            if name in self._own_segments
        ]
        self._superseded.append(
            [*superseded, self._own_version] if self._own_version else superseded
        )
        self._own_version = version
        self._own_segments &= {segment.name for segment in manifest.unsealed}
        if len(self._superseded) == self._compaction.kept_versions:
            for expired in self._superseded.popleft():
                expired.remove()

    def read(self) -> DataFrame:
        """Read all rows. Listing the segments reads one manifest, plus one page per ``page_segments`` sealed segments."""
        return self._read(list(self._segment_names()))

    def latest(self) -> DataFrame:
        """Read the rows of the latest batch, which is never compacted before the next append."""
        return self._read([segment.name for segment in self._contents().unsealed[-1:]])

    def _compact(self, manifest: _Contents) -> list[str]:
        """Compact every full tier and return the names of the replaced segments."""
        replaced_names: list[str] = []
        for tier in count():
            self._seal(manifest)
            candidates = [
                segment for segment in manifest.unsealed if segment.tier == tier
            ]
            if len(candidates) < self._compaction.fan_in:
                return replaced_names
            names = [segment.name for segment in candidates]
            total_bytes = sum(segment.size for segment in candidates)
            compacted = self._write(
                self._read(names).coalesce(
                    math.ceil(total_bytes / self._compaction.sealed_bytes)
                ),
                tier + 1,
            )
            manifest.unsealed = [
                compacted,
                *(
                    segment
                    for segment in manifest.unsealed
                    if segment not in candidates
                ),
            ]
            replaced_names += names

    def _seal(self, manifest: _Contents) -> None:
        large_segments = [
            segment
            for segment in manifest.unsealed
            if segment.size >= self._compaction.sealed_bytes
        ]
        manifest.unsealed = [
            segment for segment in manifest.unsealed if segment not in large_segments
        ]
        manifest.sealed += [segment.name for segment in large_segments]
        if len(manifest.sealed) >= self._compaction.page_segments:
            page_path = f"pages/{generate_unique_name()}.json"
            (self._location / page_path).write_json(
                {"sealed": manifest.sealed, "page": manifest.page}, indent=None
            )
            manifest.sealed, manifest.page = [], page_path

    def _segment_names(self) -> Iterator[str]:
        manifest = self._contents()
        yield from (segment.name for segment in manifest.unsealed)
        yield from manifest.sealed
        page_path = manifest.page
        while page_path:
            page = (self._location / page_path).read_json()
            yield from page["sealed"]
            page_path = page["page"]

    def _contents(self) -> _Contents:
        version = Output(self._location).current()
        return _Contents.load(version) if version else _Contents()

    def _write(self, df: DataFrame, tier: int) -> _Segment:
        name = f"segments/{generate_unique_name()}"
        df.write.parquet((self._location / name).path)
        self._own_segments.add(name)
        return _Segment(name, get_input_bytes(self._read([name])), tier)

    def _read(self, names: Sequence[str]) -> DataFrame:
        return self._location.spark.read.schema(self._schema).parquet(
            *((self._location / name).path for name in names)
        )
