"""Save and load trained models as Parquet for reuse in later batch and streaming jobs.

The files store only numeric arrays, never code. Saving fails if the path exists, and a loaded model produces the same
predictions as the original.
"""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from pyspark.sql import SparkSession

from veilframe.llm.attention import Network
from veilframe.llm.context_trees import ContextTree
from veilframe.llm.language_id import LanguageModel
from veilframe.plans.shaping import create_local_df

_SCHEMA = "language string, part string, dtype string, shape array<long>, data binary"

# Model arrays keyed by language, then by name. Language-independent arrays use the key None.
Parts = Mapping[str | None, Mapping[str, np.ndarray]]


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    trees = {language: tree._asdict() for language, tree in model.trees.items()}
    _write(spark, {None: {"order": np.array(model.order)}, **trees}, path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    parts = _read(spark, path)
    trees = {
        language: ContextTree(**parts[language])
        for language in sorted(parts.keys() - {None})
    }
    return LanguageModel(trees, int(parts[None]["order"]))


def save_quality_model(spark: SparkSession, model: Network, path: str) -> None:
    _write(spark, {None: model._asdict()}, path)


def load_quality_model(spark: SparkSession, path: str) -> Network:
    return Network(**_read(spark, path)[None])


def _write(spark: SparkSession, parts: Parts, path: str) -> None:
    rows = [
        (language, part, array.dtype.str, array.shape, array.tobytes())
        for language, arrays in parts.items()
        for part, array in arrays.items()
    ]
    create_local_df(spark, rows, _SCHEMA).write.parquet(path)


def _read(spark: SparkSession, path: str) -> Parts:
    parts = defaultdict(dict)
    for language, part, dtype, shape, data in (
        spark.read.schema(_SCHEMA).parquet(path).collect()
    ):
        parts[language][part] = np.frombuffer(data, dtype).reshape(shape)
    return parts
