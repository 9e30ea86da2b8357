"""Queries that run each corpus operator on all of ``documents`` and return per-document metrics."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from roadflow.llm.corpus import read_corpus_table
from roadflow.llm.decontamination import Decontamination
from roadflow.llm.lines import drop_common_lines
from roadflow.llm.mixing import plan_mix
from roadflow.llm.near_duplicates import NearDuplicates
from roadflow.llm.personal_data import (
    BASE_PII_TYPES,
    IDENTIFIER,
    PII_TYPES,
    find_personal_data,
)
from roadflow.llm.suffix_array import drop_repeated_bytes
from roadflow.llm.suffix_trees import drop_repeated_words
from roadflow.llm.token_store import write_token_store
from roadflow.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from roadflow.llm.toxicity_model import ToxicityModel
from roadflow.operators.joins import join_lookup
from roadflow.sources.storage import create_work_folder

TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 2
STORE_SETTING = "spark.roadflow.tokenStore"


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's personal data by kind, and list its spans as ``kind:start:end``.

    ``base_sha256`` is the hash of that list, excluding identifiers discovered by bootstrapping.
    """
    docs = read_corpus_table(spark, data_dir)
    rank = array_position(lit([kind.name for kind in PII_TYPES]), col("kind"))
    span = struct(rank, "start", concat_ws(":", "kind", "start", "end").alias("label"))

    def format_spans(condition: Column) -> Column:
        return array_join(sort_array(collect_list(when(condition, span)))["label"], ",")

    def count_kind(name: str) -> Column:
        return count_if(col("kind") == name).alias(f"n_{name}")

    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(find_personal_data(docs).spans, "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            *[count_kind(kind.name) for kind in BASE_PII_TYPES],
            _sha256(format_spans(col("kind") != IDENTIFIER.name)).alias("base_sha256"),
            format_spans(col("kind").isNotNull()).alias("spans"),
            count_kind(IDENTIFIER.name),
        )
    )


def store_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to a token store, read each back via the index, and checksum its token ids.

    ``output_dir`` defaults to the session setting ``spark.roadflow.tokenStore``, falling back to a
    work folder. ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    spark = docs.sparkSession
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_NAME
    folder = (
        output_dir
        or spark.conf.get(STORE_SETTING, None)
        or create_work_folder(spark, "tokens")
    )
    store = write_token_store(docs, folder, str(tokenizer_file), END_ID)
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "copy"
    )


def token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store all documents as token ids, and return each one's offset, length and checksum."""
    return store_tokens(read_corpus_table(spark, data_dir), output_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources 5:2:1 to 150% of the corpus, and return each document's sampled word count."""
    mix = plan_mix(read_corpus_table(spark, data_dir))
    quotas = mix.quotas.withColumn("sources", array("source"))
    sampled_words = col("size") * col("copies")
    return join_lookup(mix.documents, quotas, "sources").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents, and hash each document's remaining text."""
    return drop_common_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each benchmark item found in a document, with its position and edit distance."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return Decontamination().leaks(read_corpus_table(spark, data_dir), benchmark)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings, and hash each document's remaining bytes."""
    return drop_repeated_bytes(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        (size("bounds") / 2).cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word sequences, and hash each document's remaining text."""
    return drop_repeated_words(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the lowest id in its connected component of near-duplicates."""
    return NearDuplicates().classes(read_corpus_table(spark, data_dir))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_corpus_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train on the labelled documents, except for the third that is held out for testing."""
    labels = read_corpus_table(spark, corpus_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_corpus_table(spark, corpus_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out from training."""
    model = train_corpus_toxicity_model(spark, data_dir)
    return score_toxicity(read_corpus_table(spark, data_dir), model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
