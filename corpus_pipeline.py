"""Corpus pipeline: filter toxic text, deduplicate, decontaminate, mix sources and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the corpus tables. All but
the last return unmodified rows of ``docs``, preserving any extra columns. Null text is treated as
an empty string, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from roadflow.llm.corpus import read_corpus_table
from roadflow.llm.decontamination import Decontamination
from roadflow.llm.mixing import plan_mix
from roadflow.llm.near_duplicates import NearDuplicates
from roadflow.llm.queries import train_corpus_toxicity_model, store_tokens
from roadflow.llm.toxicity import drop_toxic
from roadflow.llm.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a model trained on the corpus labels. Without labels, keep all rows."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster, dropping duplicate rows and null ids."""
    return NearDuplicates().keep_one_per_class(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an exact or fuzzy match of a benchmark item."""
    return Decontamination().keep_clean(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix plan, emitting zero, one or two copies of each."""
    return plan_mix(docs).apply(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row, duplicates included, as token ids; return its location, length, checksum."""
    return store_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet.

    The token store is written to the directory in ``spark.roadflow.tokenStore``, if configured.
    """
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark, "pipeline") as workspace:
        for _, stage in filter_stages:
            docs = workspace.replace(docs, stage(spark, docs, sf_dir))
        return workspace.result(final_stage(spark, docs, sf_dir))
