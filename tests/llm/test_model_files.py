"""Tests for saving and loading a language model."""

from __future__ import annotations

import pytest

from rolemirror.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_documents,
)
from rolemirror.llm.model_files import (
    NETWORK_FILE,
    load_language_model,
    save_language_model,
)
from rolemirror.runtime.workspace import temporary_workspace
from tests.llm.corpora import make_documents, generate_text
from tests.support import to_multiset

SMALL_TRAINING_CONFIG = TrainingConfig(
    min_count=2, n_endings=13, n_rounds=1, n_updates=4
)


@pytest.mark.parametrize("n_texts", [20, 0])
def test_saved_model_gives_same_scores_after_workspace_cleanup(
    spark, rng, tmp_path, n_texts
):
    train_df = make_documents(
        spark, [(i, f"é😀 {generate_text(rng, 60)}") for i in range(n_texts)]
    )
    test_df = make_documents(
        spark, [(1, generate_text(rng, 200)), (2, "é😀 unheard-of"), (None, None)]
    )
    with temporary_workspace(spark):
        model = fit_language_model(train_df, SMALL_TRAINING_CONFIG)
        expected = to_multiset(score_documents(test_df, model))
        save_language_model(model, str(tmp_path))
    loaded_model = load_language_model(spark, str(tmp_path))
    assert to_multiset(score_documents(test_df, loaded_model)) == expected

    with pytest.raises(FileExistsError):
        save_language_model(loaded_model, str(tmp_path))
    (tmp_path / NETWORK_FILE).unlink()
    with pytest.raises(FileNotFoundError, match="no finished model"):
        load_language_model(spark, str(tmp_path))
