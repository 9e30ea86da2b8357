"""Detect personal data (PII) by pattern bootstrapping, using only Spark's built-in functions.

Validated e-mail addresses, IP addresses, card numbers and phone numbers are the seeds. The one or
two words before and after them are lexical patterns. A pattern is trusted if enough of its
occurrences across the corpus are adjacent to trusted values. Any identifier adjacent to a trusted
pattern becomes trusted, and contributes to the scores of its own patterns in the next round.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from roadflow.functions.barrier import let
from roadflow.llm.corpus import prepare_document_texts
from roadflow.llm.workspace import Workspace
from roadflow.operators.joins import join_lookup


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(total: Column, from_right: Column) -> Column:
            term = substring(digits, -from_right, lit(1)).cast("int") * (
                2 - from_right % 2
            )
            return total + when(term > 9, term - 9).otherwise(term)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class PiiType:
    """A PII type, defined by a regex (``shape``) and a validator that each match must pass."""

    name: str
    shape: str
    is_valid: Callable[[Column], Column] = isnotnull


# The lookbehinds and possessive quantifiers don't affect what matches. They keep matching time
# linear and stack depth constant on very long runs of letters or digits.
BASE_PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    PiiType("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    PiiType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    PiiType("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)

# Candidates for bootstrapping: handles or codes of six or more characters, with a digit or an @.
IDENTIFIER = PiiType(
    "identifier",
    r"(?<![\p{L}\w@.+-])(?=[A-Za-z_.+-]*+[0-9@])[\w@+][\w@.+-]{4,}[A-Za-z0-9]",
)
PII_TYPES = (*BASE_PII_TYPES, IDENTIFIER)

# Patterns are built from the words within this many characters of a mention.
CONTEXT_CHARS = 64
PATTERN_COLUMNS = ("side", "phrase")

# Smoothing added to a pattern's occurrence count, so a few chance hits can't give full confidence.
PRIOR_OCCURRENCES = 2


@dataclass(frozen=True)
class PersonalDataResult:
    """The detected PII spans and the learned patterns.

    ``spans`` has ``doc_id``, ``kind``, ``start`` and ``end`` (0-based code points, end exclusive),
    ``value`` and ``confidence``. ``patterns`` has the trusted patterns: the ``phrase``, the
    ``side`` of the value on which it occurs, its ``support`` in distinct trusted values and its
    ``confidence``.
    """

    spans: DataFrame
    patterns: DataFrame


def _context_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _extract_matches(kind: PiiType) -> Column:
    """Extract the leftmost non-overlapping matches of a PII type, each with its context."""

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, index: struct(
                lit(kind.name).alias("kind"),
                index.alias("at"),
                value.alias("value"),
                kind.is_valid(value).alias("valid"),
                length(gaps[index]).alias("skipped"),
                right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def add_context(values: Column) -> Column:
        gaps = when(size(values) > 0, split("text", kind.shape))
        return let(gaps, lambda parts: build_match_structs(values, parts))

    return let(regexp_extract_all("text", lit(kind.shape), 0), add_context)


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return valid matches of the base PII types, plus identifiers that don't overlap them."""
    matches = texts.select(
        "doc_id", inline(concat(*map(_extract_matches, PII_TYPES)))
    ).repartition("doc_id")
    cumulative = Window.rowsBetween(Window.unboundedPreceding, 0)
    by_kind = cumulative.partitionBy("doc_id", "kind")
    by_doc = cumulative.partitionBy("doc_id")
    end = F.sum(col("skipped") + length("value")).over(by_kind.orderBy("at"))
    spans = matches.withColumns({"start": end - length("value"), "end": end}).filter(
        "valid"
    )

    is_base = col("kind") != IDENTIFIER.name
    prev_end = F.max(when(is_base, col("end"))).over(by_doc.orderBy("start", ~is_base))
    next_start = F.min(when(is_base, col("start"))).over(by_doc.orderBy(desc("start")))
    overlaps = coalesce(
        (prev_end > col("start")) | (next_start < col("end")), lit(False)
    )
    return (
        spans.withColumn("stays", is_base | ~overlaps)
        .filter("stays")
        .select("doc_id", "kind", "start", "end", "value", "before", "after")
    )


def _build_pattern_edges(mentions: DataFrame) -> DataFrame:
    """Build the pattern-instance graph by counting ``mentions`` per pattern and value."""
    contexts = mentions.select(
        "value",
        reverse(_context_words(col("before"))).alias("before"),
        _context_words(col("after")).alias("after"),
    )
    phrases = [
        ("before", get("before", 0)),
        ("before", concat(get("before", 1), lit(" "), get("before", 0))),
        ("after", get("after", 0)),
        ("after", concat(get("after", 0), lit(" "), get("after", 1))),
    ]
    patterns = [
        struct(lit(side).alias("side"), text.alias("phrase")) for side, text in phrases
    ]
    return (
        contexts.select("value", inline(array(*patterns)))
        .dropna()
        .groupBy(*PATTERN_COLUMNS, "value")
        .agg(count("*").alias("mentions"))
    )


def _count_phrase_occurrences(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count occurrences of the given unigrams and bigrams across the corpus."""
    word_pairs = let(
        _context_words(col("text")),
        lambda words: arrays_zip(words, F.slice(words, 2, size(words))),
    )
    bigram = concat("word", lit(" "), "next")
    ngrams = texts.select(inline(word_pairs).alias("word", "next")).select(
        explode(array("word", bigram)).alias("phrase")
    )
    matches = join_lookup(ngrams, phrases, "phrase", how="semi")
    return matches.groupBy("phrase").agg(count("*").alias("occurrences"))


def _build_weighted_graph(
    work: Workspace, texts: DataFrame, mentions: DataFrame, min_support: int
) -> DataFrame:
    """Return the edges of patterns with at least ``min_support`` distinct values.

    Each edge is weighted by its ``share`` of the pattern's occurrences.
    """
    edges = work.table(_build_pattern_edges(mentions))
    candidates = work.table(
        edges.groupBy(*PATTERN_COLUMNS)
        .agg(count("*").alias("values"), F.sum("mentions").alias("filled"))
        .filter(col("values") >= min_support)
    )
    phrases = work.table(candidates.select("phrase").distinct())
    counts = work.table(
        candidates.join(_count_phrase_occurrences(texts, phrases), "phrase", "left")
    )
    share = col("mentions") / (greatest("occurrences", "filled") + PRIOR_OCCURRENCES)
    weighted_edges = join_lookup(edges, counts, *PATTERN_COLUMNS, how="inner")
    return work.table(
        weighted_edges.select(*PATTERN_COLUMNS, "value", share.alias("share"))
    )


def find_personal_data(
    docs: DataFrame,
    known_values: DataFrame | None = None,
    rounds: int = 4,
    min_support: int = 3,
    min_confidence: float = 0.4,
) -> PersonalDataResult:
    """Scan each full text for the base PII types, and discover identifiers from their contexts.

    ``known_values`` optionally supplies extra seeds in a ``value`` column. A pattern needs
    ``min_support`` distinct trusted values, so duplicate documents cannot inflate its support. It
    must also reach ``min_confidence``: the fraction of its occurrences adjacent to trusted values,
    weighted by their confidence. Base spans have confidence 1 and are always kept, even where types
    overlap. Discovered spans have the kind ``identifier``.

    Null and empty texts have no spans, duplicate rows count once, and rows without an id are
    dropped.
    """
    if rounds < 1:
        raise ValueError("bootstrapping takes at least one round")
    texts = prepare_document_texts(docs)
    with Workspace(docs.sparkSession, "personal-data") as work:
        mentions = work.table(_extract_mentions(texts))
        graph = _build_weighted_graph(work, texts, mentions, min_support)
        is_base = col("kind") != IDENTIFIER.name
        seeds = mentions.filter(is_base).select("value")
        if known_values is not None:
            seeds = seeds.union(known_values.select(col("value").cast("string")))
        trusted = seeds = work.table(
            seeds.distinct().withColumn("confidence", lit(1.0))
        )

        pattern_count = 0
        for _ in range(rounds):
            confidence = F.round(F.sum(col("share") * col("confidence")), 9)
            patterns = work.table(
                graph.join(trusted, "value")
                .groupBy(*PATTERN_COLUMNS)
                .agg(count("*").alias("support"), confidence.alias("confidence"))
                .filter(
                    (col("support") >= min_support)
                    & (col("confidence") >= min_confidence)
                )
            )
            prev_count, pattern_count = pattern_count, patterns.count()
            if pattern_count == prev_count:
                break
            inferred = join_lookup(
                graph, patterns, *PATTERN_COLUMNS, how="inner"
            ).select(seeds.columns)
            max_confidence = F.max("confidence").alias("confidence")
            trusted = work.table(
                seeds.union(inferred).groupBy("value").agg(max_confidence)
            )

        matches = mentions.drop("before", "after")
        discovered = join_lookup(
            matches.filter(~is_base), trusted, "value", how="inner"
        )
        spans = (
            matches.filter(is_base)
            .withColumn("confidence", lit(1.0))
            .unionByName(discovered)
        )
        return PersonalDataResult(work.result(spans), work.result(patterns))
