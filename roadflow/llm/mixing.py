"""Mixing sources to target weights, where a document may belong to several sources.

Spark aggregates word counts by membership pattern, a min-cost flow allocates those words to source
quotas while minimising repetition, and Spark then samples whole documents for each pattern.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_size,
    array_sort,
    col,
    inline,
    lit,
    min_by,
    regexp_count,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from roadflow.llm.corpus import WORD, nest_rows, deduplicate_by_id, text_or_empty
from roadflow.llm.flow import (
    MembershipPattern,
    QuotaFlow,
    Source,
    allocate_capped_quotas,
)
from roadflow.llm.workspace import Workspace
from roadflow.operators.joins import join_lookup
from roadflow.sources.storage import create_local_df

# The flow is solved on the driver, so inputs with more patterns than this are rejected.
MAX_PATTERNS = 1_000_000

# The leading bits of a document's sampling hash give its bucket (the "shelf" column). Only one
# bucket per pattern is ever sorted.
BUCKET_BITS = 12

QUOTA_SCHEMA = "source string, source_size long, target double, routed long"
ALLOCATION_SCHEMA = "pattern string, passes int, rest long"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix of sources.

    ``documents`` has ``doc_id``, ``sources``, ``size`` and the number of ``copies`` (possibly 0).
    ``quotas`` has each ``source``, its ``source_size``, its ``target`` and the number of words
    ``routed`` to it.
    """

    documents: DataFrame
    quotas: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each document repeated ``copies`` times, with all its columns."""
        copy_counts = self.documents.filter(col("copies") > 0).select(
            "doc_id", "copies"
        )
        sampled = join_lookup(
            nest_rows(deduplicate_by_id(docs)), copy_counts, "doc_id", how="inner"
        )
        return sampled.select(inline(array_repeat("row", col("copies"))))


def _membership(docs: DataFrame, column: str) -> Column:
    """Return a document's sorted, distinct sources, or a single null source if it has none."""
    if not isinstance(docs.schema[column].dataType, ArrayType):
        return array(col(column).cast("string"))
    sources = array_sort(array_distinct(col(column).cast("array<string>")))
    return when(array_size(sources) > 0, sources).otherwise(
        array(lit(None).cast("string"))
    )


def _pattern_sizes(
    doc_sizes: DataFrame,
) -> tuple[dict[MembershipPattern, int], dict[MembershipPattern, str]]:
    """Collect the word count and the ``pattern`` join key of each membership pattern."""
    totals = doc_sizes.groupBy("pattern", "sources").agg(F.sum("size").alias("words"))
    rows = sorted(totals.take(MAX_PATTERNS + 1), key=lambda row: row.pattern)
    if len(rows) > MAX_PATTERNS:
        raise ValueError(
            f"more than {MAX_PATTERNS} combinations of sources; use coarser sources"
        )
    sizes = {tuple(row.sources): row.words for row in rows}
    return sizes, {tuple(row.sources): row.pattern for row in rows}


def _assign_source_weights(
    sources: Sequence[Source], weights: Mapping[Source, float] | Sequence[float]
) -> dict[Source, float]:
    if isinstance(weights, Mapping):
        return {source: weights.get(source, 0) for source in sources}
    return dict(zip(sources, cycle(weights)))


def _find_first_overflow_rows(df: DataFrame, order_by: str) -> DataFrame:
    """Return each pattern's first row to overflow its budget, with what remains in ``rest``."""
    window = (
        Window.partitionBy("pattern")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining = col("rest") - (F.sum("size").over(window) - col("size"))
    return df.withColumn("rest", remaining).filter(
        col("rest").between(0, col("size") - 1)
    )


def _sample_documents(
    workspace: Workspace, doc_sizes: DataFrame, allocations: DataFrame, seed: int
) -> DataFrame:
    """Compute each document's ``copies``: one per full pass, plus one if sampled for the remainder.

    Documents are sampled in seeded hash order while they fit the word budget. Of the others, the
    one closest in size to the remaining budget is added if that reduces the error.
    """
    sample_hash = xxhash64(lit(seed), "doc_id")
    bucketed = doc_sizes.withColumns(
        {
            "draw": struct(sample_hash.alias("number"), "doc_id"),
            "shelf": shiftright(sample_hash, 64 - BUCKET_BITS),
        }
    )
    bucket_sizes = bucketed.groupBy("pattern", "shelf").agg(F.sum("size").alias("size"))
    cutoff_buckets = _find_first_overflow_rows(
        join_lookup(bucket_sizes, allocations, "pattern"), "shelf"
    )
    cutoff_buckets = workspace.table(cutoff_buckets.select("pattern", "shelf", "rest"))
    boundary_docs = join_lookup(
        bucketed, cutoff_buckets, "pattern", "shelf", how="inner"
    )
    cutoffs = workspace.table(
        _find_first_overflow_rows(boundary_docs, "draw").select(
            "pattern", col("draw").alias("cut"), "rest"
        )
    )

    with_cutoffs = join_lookup(bucketed, cutoffs, "pattern")
    size_error = F.abs(col("size") - col("rest"))
    fillers = workspace.table(
        with_cutoffs.filter((col("draw") >= col("cut")) & (size_error < col("rest")))
        .groupBy("pattern")
        .agg(min_by("doc_id", struct(size_error, "draw")).alias("filler"))
    )
    is_sampled = (col("draw") < col("cut")) | (col("doc_id") == col("filler"))
    copies = when(col("size") > 0, col("passes") + when(is_sampled, 1).otherwise(0))
    joined = join_lookup(
        join_lookup(with_cutoffs, fillers, "pattern"),
        allocations.drop("rest"),
        "pattern",
    )
    return joined.select(
        "doc_id", "sources", "size", copies.otherwise(0).alias("copies")
    )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float] | Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_copies: int = 2,
    seed: int = 42,
    source_column: str = "source",
) -> MixPlan:
    """Plan a sample of ``share`` times the corpus word count, split across sources by weight.

    The source column holds a name or an array of names. ``weights`` is either a mapping from name
    to weight (default 0) or a sequence cycled over the sources in code point order, nulls last.
    ``max_copies`` caps both each target, as a multiple of its source's size, and the copies of each
    document. Each copy counts towards one source only. A pattern's sampled word count differs from
    its allocation by at most half a document.

    Null is treated as a regular source. Documents without words are never sampled, duplicate rows
    count once, and rows with a null id are excluded. The result depends only on the rows and seed.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs)
    with Workspace(spark, "mixing") as workspace:
        doc_sizes = workspace.table(
            docs.select(
                col("doc_id").cast("long"),
                _membership(docs, source_column).alias("sources"),
                regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size"),
            ).withColumn("pattern", to_json("sources"))
        )
        sizes, pattern_keys = _pattern_sizes(doc_sizes)
        source_sizes: Counter[Source] = Counter()
        for pattern, size in sizes.items():
            source_sizes.update(dict.fromkeys(pattern, size))
        sources = sorted(source_sizes, key=lambda source: (source is None, source))
        targets = allocate_capped_quotas(
            Fraction(share) * sum(sizes.values()),
            _assign_source_weights(sources, weights),
            {source: max_copies * source_sizes[source] for source in sources},
        )
        flow = QuotaFlow(
            sizes, {source: round(targets[source]) for source in sources}, max_copies
        )

        routed: Counter[Source] = Counter()
        for words_by_source in flow.routed.values():
            routed.update(words_by_source)
        quotas = [(s, source_sizes[s], float(targets[s]), routed[s]) for s in sources]
        allocations = [
            (pattern_keys[p], *divmod(flow.load(p), max(size, 1)))
            for p, size in sizes.items()
        ]
        allocations_df = create_local_df(
            spark, allocations, StructType.fromDDL(ALLOCATION_SCHEMA)
        )
        documents = workspace.result(
            _sample_documents(workspace, doc_sizes, allocations_df, seed)
        )
        return MixPlan(
            documents, create_local_df(spark, quotas, StructType.fromDDL(QUOTA_SCHEMA))
        )
