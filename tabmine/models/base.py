"""Dataclass-based ``pyspark.ml`` stages that compose in a ``Pipeline``. Fitted models can be saved and loaded."""

import json
from dataclasses import fields

import numpy as np
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from tabmine.sources.folders import write_text


class Learner(Estimator):
    """An estimator whose parameters are dataclass fields; override them with ``dataclasses.replace``."""

    def __post_init__(self):
        super().__init__()


class Fitted(Model, MLReadable, MLWritable):
    """A model that stores all of its state in dataclass fields."""

    def __post_init__(self):
        super().__init__()

    def write(self) -> MLWriter:
        return _FieldWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _FieldReader(cls)


class _FieldWriter(MLWriter):
    """Saves plain fields as JSON in the stage's metadata, and DataFrames and nested models in sibling directories."""

    def __init__(self, model: Fitted):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        def encode(value, name: str):
            if isinstance(value, DataFrame):
                value.write.parquet(f"{path}/{name}")
                return {"table": name}
            if isinstance(value, Transformer):
                value.save(f"{path}/{name}")
                return {"model": name}
            if isinstance(value, np.ndarray):
                return {"array": value.tolist()}
            if isinstance(value, dict):
                return {"items": encode(list(value.items()), name)}
            if isinstance(value, list | tuple):
                return [
                    encode(element, f"{name}-{i}") for i, element in enumerate(value)
                ]
            return value.item() if isinstance(value, np.generic) else value

        state = {
            field.name: encode(getattr(self.model, field.name), field.name)
            for field in fields(self.model)
        }
        model_class = type(self.model)
        # Pipelines resolve a stage's class from this file when loading.
        metadata = {
            "class": f"{model_class.__module__}.{model_class.__name__}",
            "state": state,
        }
        write_text(
            self.sparkSession, f"{path}/metadata/part-00000", json.dumps(metadata)
        )


class _FieldReader(MLReader):
    def __init__(self, model_class: type[Fitted]):
        super().__init__()
        self.model_class = model_class

    def load(self, path: str) -> Fitted:
        def decode(value):
            match value:
                case {"table": name}:
                    return self.sparkSession.read.parquet(f"{path}/{name}")
                case {"model": name}:
                    return DefaultParamsReader.loadParamsInstance(
                        f"{path}/{name}", self.sparkSession
                    )
                case {"array": elements}:
                    return np.array(elements)
                case {"items": items}:
                    return dict(decode(items))
                case list():
                    return [decode(element) for element in value]
            return value

        state = DefaultParamsReader.loadMetadata(path, self.sparkSession)["state"]
        return self.model_class(
            **{name: decode(value) for name, value in state.items()}
        )
