"""Document toxicity scoring with a recurrent network trained on a labelled sample.

The model is about 0.5 MB regardless of corpus size, and inference runs map-side.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from roadflow.functions.barrier import computed_once
from roadflow.llm.arrays import text_slices
from roadflow.llm.corpus import spread, select_texts, text_or_empty
from roadflow.llm.toxicity_model import ToxicityModel, TrainingConfig
from roadflow.llm.workspace import limit_text_batches
from roadflow.memory import release_freed_memory

THRESHOLD = 0.7
TEXT_BATCH_BYTES = 2 * 1024**2


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_class: int = 2500,
    bytes_per_class: int = 8 * 1024**2,
    settings: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on a seeded, stratified sample of documents with a 0/1 ``toxic`` value in ``labels``.

    Each class is capped at ``documents_per_class`` untruncated texts and ``bytes_per_class`` bytes.
    Samples are weighted to restore the class distribution of the full label set, and identical
    texts are deduplicated within each class. Text is the only model input. Null labels are ignored,
    and an id with conflicting labels is treated as toxic.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("toxic")
    )
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())

    sample_key = xxhash64(lit(settings.seed), "doc_id")
    nontoxic_labels, toxic_labels = (
        valid_labels.filter(col("toxic") == label)
        .orderBy(sample_key)
        .limit(documents_per_class)
        for label in (False, True)
    )
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("toxic").orderBy("draw")
    )
    sample = (
        select_texts(docs)
        .filter(octet_length("text") <= bytes_per_class)
        .join(broadcast(nontoxic_labels.union(toxic_labels)), "doc_id")
        .groupBy("toxic", "text")
        .agg(F.min(sample_key).alias("draw"))
        .withColumn("fits", cumulative_bytes <= bytes_per_class)
        .filter("fits")
        .toArrow()
        .sort_by([("draw", "ascending"), ("text", "ascending")])
    )
    is_toxic = sample["toxic"].to_numpy()
    sample_counts = np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    sample_weights = (
        np.where(is_toxic, class_counts.get(True, 0), class_counts.get(False, 0))
        / sample_counts
    )
    release_freed_memory()
    return ToxicityModel.fit(
        sample["text"].combine_chunks(), is_toxic, sample_weights, settings
    )


def _with_toxicity_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = [
            model.score(texts[rows]) for rows in text_slices(texts, TEXT_BATCH_BYTES)
        ]
        return pa.array(np.concatenate(scores))

    limit_text_batches(docs.sparkSession)
    rows = spread(docs).select(struct("*").alias("row"), text_or_empty().alias("text"))
    return rows.select("row", computed_once(score=toxicity("text")))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` in [0, 1], the maximum over all its text windows.

    Rows are scored independently, including those with null or duplicate ids. A null or empty text
    is scored as a single empty window.
    """
    return _with_toxicity_score(docs, model).select("row.doc_id", "score")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all input columns."""
    return (
        _with_toxicity_score(docs, model)
        .filter(col("score") < threshold)
        .select("row.*")
    )
