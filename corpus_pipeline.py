"""Pipeline that turns raw documents into packed training sequences using the `channelmill.llm` operators.

Each stage takes the session, the previous stage's output and the table directory. All stages but the last filter
rows without modifying any column. Null texts are treated as empty, so at most one remains after deduplication.
The same applies to each set of duplicate rows. Every stage accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelmill.llm.decontamination import drop_contaminated
from channelmill.llm.documents import read_corpus_table
from channelmill.llm.exact_dedup import drop_exact_duplicates
from channelmill.llm.queries import build_packing_plan, toxicity_model
from channelmill.llm.simhash import drop_near_duplicates
from channelmill.llm.toxicity import drop_toxic
from channelmill.workspace import materialize, staging


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with items from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with staging(spark) as stage:
        for stage_fn in filter_stages:
            docs = stage(stage_fn(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
