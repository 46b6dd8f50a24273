"""End-to-end pipeline tests on a synthetic corpus with one injected defect of each kind."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rolemirror.llm.shard_files import read_sequences
from rolemirror.runtime.workspace import materialize, get_shared_folder
from tests.llm.corpora import make_documents, apply_random_edits, generate_text
from tests.support import create_arrow_table

DOCUMENTS_SCHEMA = "doc_id bigint, text, lang, source, n_chars bigint"


def write_corpus(folder, rows, benchmark_text: str) -> str:
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, rows), folder / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table("item_id bigint, text", [(0, benchmark_text)]),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path, rng):
    benchmark_text = generate_text(rng, 30)
    clean_texts = [generate_text(rng, 120) for _ in range(199)] + [
        generate_text(rng, 20_000)
    ]
    low_quality = {200: None, 201: "", 202: clean_texts[0].upper()}
    duplicates = {
        203: clean_texts[1],
        204: apply_random_edits(rng, clean_texts[2], 1),
        None: clean_texts[3],
    }
    contaminated = {205: f"{generate_text(rng, 100)} {benchmark_text}"}
    texts = [
        *enumerate(clean_texts),
        (4, clean_texts[4]),
        *low_quality.items(),
        *duplicates.items(),
        *contaminated.items(),
    ]
    rows = [
        (*row, rng.choice(["en", "de", None]), rng.choice(["a", "b", None]))
        for row in texts
    ]
    corpus_dir = write_corpus(tmp_path, rows, benchmark_text)

    docs, ids_by_stage = make_documents(spark, rows, ", lang, source"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, corpus_dir), "stage")
        assert result_df.dtypes == docs.dtypes
        docs = result_df
        ids_by_stage.append([row.doc_id for row in docs.collect()])
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids = ids_by_stage
    assert set(filtered_ids) == {*range(200), *duplicates, *contaminated}
    assert sorted(deduplicated_ids) == [*range(200), *contaminated]
    assert sorted(decontaminated_ids) == [*range(200)]
    assert set(mixed_ids) < set(decontaminated_ids) and len(mixed_ids) > 100

    paths_before = set(Path(get_shared_folder(spark)).rglob("*"))
    index = corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "shards")).collect()
    assert set(Path(get_shared_folder(spark)).rglob("*")) == paths_before
    assert {doc_id for row in index for doc_id in row.doc_ids} == set(mixed_ids)
    assert len(list(read_sequences(str(tmp_path / "shards")))) == len(index)


def test_empty_corpus(spark, tmp_path, rng):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, [], generate_text(rng, 30))
        ).count()
        == 0
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, rng, monkeypatch
):
    rows = [(doc_id, generate_text(rng, 9)) for doc_id in range(12)]
    executed_divisors = []
    failing_divisors = {3}

    def make_filter_stage(divisor: int):
        def stage(spark, docs, sf_dir):
            executed_divisors.append(divisor)
            remainder_expr = (
                f"doc_id % {divisor}"
                if divisor not in failing_divisors
                else "raise_error('stopped')"
            )
            return docs.filter(f"if(doc_id = 0, 0, {remainder_expr}) > 0")

        return f"multiples_of_{divisor}", stage

    def run_pipeline(output_name: str) -> set[int]:
        executed_divisors.clear()
        index = corpus_pipeline.run(
            spark, corpus_dir, str(tmp_path / output_name), str(tmp_path / "stages")
        )
        return {doc_id for row in index.collect() for doc_id in row.doc_ids}

    stages = [make_filter_stage(2), make_filter_stage(3), corpus_pipeline.STAGES[-1]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    corpus_dir = write_corpus(tmp_path, rows, "item")
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("first")
    failing_divisors.clear()
    assert (run_pipeline("second"), executed_divisors) == ({1, 5, 7, 11}, [3])
    write_corpus(tmp_path, rows[:8], "item")
    assert (run_pipeline("of-other-input"), executed_divisors) == ({1, 5, 7}, [2, 3])
