"""Save and load fitted models as JSON for reuse across corpora. Unlike pickle, loading cannot run arbitrary code."""

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from kerbside.llm.pii.boosting import Leaf, Split
from kerbside.llm.pii.model import SpanModel
from kerbside.llm.quality import FourierMap, QualityModel
from kerbside.llm.string_kernel import KernelMachine, SubsequenceKernel
from kerbside.llm.toxicity import ToxicityModel
from kerbside.sources.folders import Folder

MODEL_FILENAME = "model.json"
# Weights are only valid for the features they were fitted on. Bump this version when the features change.
FORMAT_VERSION = 1

Model = QualityModel | ToxicityModel | SpanModel
SERIALIZABLE_TYPES = {
    cls.__name__: cls
    for cls in (
        QualityModel,
        FourierMap,
        ToxicityModel,
        KernelMachine,
        SubsequenceKernel,
        SpanModel,
        Split,
        Leaf,
    )
}


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Save the model to a folder with no existing model. Toxicity model files contain words from the training data."""
    Folder(spark, folder).publish_json(
        MODEL_FILENAME, {"version": FORMAT_VERSION, "model": _written(model)}
    )


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load the model saved in ``folder``. It reproduces the original model's scores exactly."""
    payload = Folder(spark, folder).read_json(MODEL_FILENAME)
    if payload["version"] != FORMAT_VERSION:
        raise ValueError(
            f"The model in {folder} has version {payload['version']}, not {FORMAT_VERSION}; fit it anew"
        )
    return _restored(payload["model"])


def _written(value):
    """Convert a value to JSON-compatible data, tagging types that JSON cannot distinguish as ``{type: data}``."""
    if (type_name := type(value).__name__) in SERIALIZABLE_TYPES:
        fields = (
            value._fields
            if isinstance(value, tuple)
            else [field.name for field in dataclasses.fields(value)]
        )
        return {type_name: {field: _written(getattr(value, field)) for field in fields}}
    match value:
        case np.ndarray():
            return {"numbers": value.tolist()}
        case pa.Array():
            return {"strings": value.to_pylist()}
        case dict():
            return {"mapping": value}
        case list():
            return list(map(_written, value))
    return value


def _restored(value):
    match value:
        case {"numbers": numbers}:
            return np.array(numbers, np.float64)
        case {"strings": strings}:
            return pa.array(strings, pa.string())
        case {"mapping": mapping}:
            return mapping
        case dict():
            ((type_name, fields),) = value.items()
            return SERIALIZABLE_TYPES[type_name](
                **{field: _restored(data) for field, data in fields.items()}
            )
        case list():
            return list(map(_restored, value))
    return value
