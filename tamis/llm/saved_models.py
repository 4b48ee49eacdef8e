"""Persist trained models across Spark applications so that later batches are all scored by the same model.

A model is stored as a directory of Parquet tables on any file system that Spark supports. Weights are bounded-size
arrays in NumPy's ``.npy`` format. Nothing is pickled, so loading a model cannot execute code from it. Saving over an
existing model raises an error.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import fields
from io import BytesIO

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from tamis.llm.boosting import BoostedTrees
from tamis.llm.byte_network import ByteNetwork
from tamis.llm.hidden_markov import HiddenMarkovModel
from tamis.llm.language_model import Alphabet, LanguageModel
from tamis.llm.span_fitting import SpanModel
from tamis.llm.vocabulary import N_LAST_BYTE_VALUES, FrequentTokens


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Save a model returned by ``train_language_model``. Rare token counts are written as a distributed table."""
    model.rare_tokens.write.parquet(f"{folder}/rare_tokens")
    _save_arrays(spark, vars(model.alphabet.frequent) | vars(model.chain), folder)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a saved model for use with ``score_texts``."""
    arrays = _load_arrays(spark, folder)
    frequent_tokens = _dataclass_from_arrays(
        FrequentTokens, arrays | {"fingerprints": pd.Index(arrays["fingerprints"])}
    )
    rare_tokens = spark.read.parquet(f"{folder}/rare_tokens")
    hmm = _dataclass_from_arrays(HiddenMarkovModel, arrays)
    return LanguageModel(
        Alphabet(frequent_tokens, len(hmm.emission) - N_LAST_BYTE_VALUES),
        hmm,
        rare_tokens,
    )


def save_quality_classifier(
    spark: SparkSession, network: ByteNetwork, folder: str
) -> None:
    """Save a network returned by ``train_quality_classifier``."""
    _save_arrays(spark, network._asdict(), folder)


def load_quality_classifier(spark: SparkSession, folder: str) -> ByteNetwork:
    """Load a saved network for use with ``with_quality_score``."""
    return ByteNetwork(**_load_arrays(spark, folder))


def save_span_model(spark: SparkSession, model: SpanModel, folder: str) -> None:
    """Save a model returned by ``train_span_model``. It contains feature splits but no training text."""
    calibration = {"calibration": [model.scale, model.shift]}
    thresholds = {
        "kinds": list(model.thresholds),
        "accepted_from": list(model.thresholds.values()),
    }
    _save_arrays(spark, vars(model.trees) | calibration | thresholds, folder)


def load_span_model(spark: SparkSession, folder: str) -> SpanModel:
    """Load a saved model for use with ``find_personal_data`` and ``redact_personal_data``."""
    arrays = _load_arrays(spark, folder)
    thresholds = dict(zip(arrays["kinds"].tolist(), arrays["accepted_from"].tolist()))
    return SpanModel(
        _dataclass_from_arrays(BoostedTrees, arrays),
        *arrays["calibration"].tolist(),
        thresholds,
    )


def _dataclass_from_arrays(cls: type, arrays: Mapping[str, ArrayLike]):
    return cls(**{field.name: arrays[field.name] for field in fields(cls)})


def _save_arrays(
    spark: SparkSession, arrays: Mapping[str, ArrayLike], folder: str
) -> None:
    def serialize(values: ArrayLike) -> bytes:
        buffer = BytesIO()
        np.save(buffer, np.asarray(values), allow_pickle=False)
        return buffer.getvalue()

    table = pa.table(
        {"name": list(arrays), "npy": [serialize(values) for values in arrays.values()]}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{folder}/weights")


def _load_arrays(spark: SparkSession, folder: str) -> dict[str, np.ndarray]:
    rows = spark.read.parquet(f"{folder}/weights").collect()
    return {row.name: np.load(BytesIO(row.npy), allow_pickle=False) for row in rows}
