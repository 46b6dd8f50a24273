"""Build shuffled token shards from raw documents: filter, deduplicate, decontaminate, mix, write.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve their input columns. Null and empty texts fail the quality rules, rows are
deduplicated by id, and an empty input produces an empty index. No stage truncates the text it
reads.

    spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR [--keep-stages DIR]
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rolemirror.llm.corpus import sample_documents, read_documents, read_table
from rolemirror.llm.decontamination import drop_contaminated
from rolemirror.llm.jaccard_join import drop_near_duplicates
from rolemirror.llm.quality import filter_by_quality
from rolemirror.llm.stages import stage_tables
from rolemirror.llm.token_shards import write_token_shards
from rolemirror.llm.tokenizer import Tokenizer
from rolemirror.runtime.session import build_session
from rolemirror.runtime.workspace import new_folder_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions."""
    return sample_documents(docs)


def token_output(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token shards (to the shared directory by default) and return their index."""
    return write_token_shards(
        docs, output or new_folder_path(spark, "token-shards"), Tokenizer.load()
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token_output", token_output),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    keep_stages: str | None = None,
) -> DataFrame:
    """Run the pipeline, checkpointing to Parquet between stages, and return the shard index.

    By default, only the shards, index and manifest are retained. With ``keep_stages``, checkpoints
    are kept in that directory, and a rerun on the same input files resumes from the latest one.
    """
    *filter_stages, (_, write_stage) = STAGES
    with stage_tables(spark, sf_dir, keep_stages) as checkpoints:
        docs = read_documents(spark, sf_dir)
        for name, stage in filter_stages:
            docs = checkpoints.after(name, partial(stage, spark, docs, sf_dir))
        return write_stage(spark, docs, sf_dir, output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    parser.add_argument(
        "--keep-stages", metavar="DIR", help="keep each stage's result, to resume"
    )
    arguments = parser.parse_args()
    index = run(
        build_session(), arguments.corpus, arguments.output, arguments.keep_stages
    )
    print(f"wrote {index.count()} sequences to {arguments.output}")
