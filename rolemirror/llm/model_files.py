"""Save and load trained language models, so later jobs can score new corpora without retraining."""

from __future__ import annotations

import json
import posixpath

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from rolemirror.llm.gru import NetworkShape
from rolemirror.llm.language_model import LanguageModel, SymbolVocabulary
from rolemirror.runtime import filesystem

NETWORK_FILE = "network.json"
COUNTS_FOLDER = "word_counts"

_TOTAL_FIELDS = ("n_documents", "n_tokens", "n_types")


def save_language_model(model: LanguageModel, model_dir: str) -> None:
    """Save a model to a new directory that does not depend on any intermediate table.

    The executors write the word counts, which grow with the corpus. The fixed-size network file is
    written last and atomically, so its presence marks the save as complete.

    Raises:
        FileExistsError: If the directory is not empty.
    """
    spark = model.word_counts.sparkSession
    if filesystem.count_entries(spark, model_dir):
        raise FileExistsError(f"{model_dir} is not empty")
    model.word_counts.write.parquet(posixpath.join(model_dir, COUNTS_FOLDER))
    network = {
        **{name: getattr(model, name) for name in _TOTAL_FIELDS},
        "common_words": model.symbols.common_words.to_pylist(),
        "symbol_numbers": model.symbols.numbers.tolist(),
        "symbol_counts": model.symbols.counts.tolist(),
        "width": model.shape.width,
        "class_bounds": model.shape.class_bounds,
        "parameters": model.parameters.tolist(),
    }
    filesystem.write_text_atomically(
        spark, posixpath.join(model_dir, NETWORK_FILE), json.dumps(network)
    )


def load_language_model(spark: SparkSession, model_dir: str) -> LanguageModel:
    """Load a saved model. It produces exactly the same scores as the original.

    Raises:
        FileNotFoundError: If the directory contains no model, or the save was interrupted.
    """
    files = filesystem.list_entries(spark, model_dir, NETWORK_FILE)
    if not files:
        raise FileNotFoundError(f"{model_dir} has no finished model")
    network = json.loads(filesystem.read_text(spark, files[0]))
    counts_path = filesystem.escape_glob(posixpath.join(model_dir, COUNTS_FOLDER))
    return LanguageModel(
        word_counts=spark.read.schema("word string, count long").parquet(counts_path),
        **{name: network[name] for name in _TOTAL_FIELDS},
        symbols=SymbolVocabulary(
            pa.array(network["common_words"], pa.string()),
            np.array(network["symbol_numbers"], np.int32),
            np.array(network["symbol_counts"], np.int64),
        ),
        shape=NetworkShape(network["width"], tuple(network["class_bounds"])),
        parameters=np.array(network["parameters"], np.float32),
    )
