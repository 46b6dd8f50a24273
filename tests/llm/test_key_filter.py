"""Test that texts with no matching join key are filtered out before the shuffle."""

from __future__ import annotations

import re

from rolemirror.llm import key_filter
from rolemirror.llm.repeats import RepeatedBytes
from rolemirror.runtime.session import session_settings
from tests.llm.corpora import make_documents, generate_text
from tests.support import get_final_plan


def get_flagged_ids(spark, n_matches: int) -> set[int]:
    df = key_filter.flag_possible_matches(
        spark.range(10_000), spark.range(n_matches), "id", "flag"
    )
    return {row.id for row in df.filter("flag").collect()}


def test_flags_all_matches_with_few_false_positives(spark):
    flagged_ids = get_flagged_ids(spark, 500)
    assert flagged_ids >= set(range(500))
    assert len(flagged_ids) < 1500
    assert get_flagged_ids(spark, 0) == set()


def test_saturated_bitmap_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "_MAX_WORDS", 2)
    assert get_flagged_ids(spark, 500) >= set(range(500))


def test_repeat_removal_filters_texts_before_shuffle(spark, rng, tmp_path):
    texts = [generate_text(rng, 150) for _ in range(20)]
    make_documents(spark, list(enumerate([texts[0], *texts]))).write.parquet(
        str(tmp_path / "docs")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = RepeatedBytes(spark.read.parquet(str(tmp_path / "docs"))).removed()
        assert re.search(
            r"Exchange hashpartitioning.*key.*\n.*\n.*_bits", get_final_plan(result)
        )
        assert {row.doc_id for row in result.collect() if not row.kept} == {0, 1}
