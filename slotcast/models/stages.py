"""Custom Spark ML pipeline stages, so that preprocessing and the model are saved and loaded together.

Spark's built-in encoders and linear models hold all their state on the driver. These stages can keep state in
DataFrames instead, which are saved in the stage's pipeline directory and joined at transform time.
"""

import json
from abc import abstractmethod
from typing import Self

from pyspark.ml import Model, PipelineModel
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter

from slotcast.sources.files import Location


class FittedStage(Model, MLWritable, MLReadable):
    """Base class for dataclass stages that ``PipelineModel.load`` can restore wherever this library is installed."""

    def __post_init__(self):
        Model.__init__(self)

    @abstractmethod
    def save_state(self, location: Location) -> None:
        """Write the stage's fitted state to its directory."""

    @classmethod
    @abstractmethod
    def load_state(cls, location: Location) -> Self:
        """Load a stage written by :meth:`save_state`."""

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


def save_pipeline(pipeline: PipelineModel, location: Location) -> None:
    pipeline.write().session(location.spark).save(location.path)


def load_pipeline(location: Location) -> PipelineModel:
    return PipelineModel.read().session(location.spark).load(location.path)


class _StageWriter(MLWriter):
    def __init__(self, stage: FittedStage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        location = Location(self.sparkSession, path)
        stage_cls = type(self._stage)
        if location.exists():
            raise FileExistsError(f"{location} exists already")
        metadata = {
            "class": f"{stage_cls.__module__}.{stage_cls.__name__}",
            "uid": self._stage.uid,
        }
        (location / "metadata" / "part-00000").write_bytes(
            json.dumps(metadata).encode()
        )
        self._stage.save_state(location)


class _StageReader(MLReader):
    def __init__(self, kind: type[FittedStage]):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> FittedStage:
        return self._kind.load_state(Location(self.sparkSession, path))
