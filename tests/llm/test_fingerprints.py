"""Tests for Order MinHash: parity with a pure Python reference and sensitivity to edits."""

import random
import re
import struct
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql.functions import col

from roadflow.llm.fingerprints import (
    CHARACTER_TOKENS,
    OrderMinHash,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.support import make_df, physical_plan, generate_text


def spark_hash(parts):
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return digest - 2**64 * (digest >= 2**63)


def reference_fingerprint(text):
    words = (text or "").encode().split()
    seed = struct.pack("<i", 42)
    kmers = [spark_hash([seed, *words[i : i + 2]]) >> 28 for i in range(len(words))]
    counts, bins = Counter(), defaultdict(list)
    for position, kmer in enumerate(kmers):
        occurrence_key = struct.pack("<q", kmer), struct.pack("<i", counts[kmer] - 1)
        rank = spark_hash(occurrence_key) >> 28 if counts[kmer] else kmer
        bins[rank % 2**36 >> 30].append((rank, position))
        counts[kmer] += 1
    entries = []
    for bin_id in sorted(bins):
        in_text_order = sorted(sorted(bins[bin_id])[:2], key=lambda element: element[1])
        digest = spark_hash(struct.pack("<q", rank) for rank, _ in in_text_order)
        entries.append(f"{bin_id:02x}{digest % 2**64 >> 32:08x}")
    return "".join(entries)


def compute_similarities(spark, pairs, method=OrderMinHash(bin_bits=8)):
    pairs_df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    fingerprints_df = pairs_df.select(
        *(method.fingerprint(col(column)).alias(column) for column in "ab")
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(col("a"), col("b"))
        ).collect()
    ]


def test_matches_reference_on_every_row(spark):
    rows = [(size, generate_text(size, size)) for size in (1, 2, 3, 50, 700, 30_000)]
    rows += [(None, "no id"), (7, None), (8, " \n"), (9, "ha " * 500), (9, "ha " * 500)]
    result_df = fingerprint_documents(make_df(spark, rows))
    assert not re.search("Python|Pandas|Arrow", physical_plan(result_df))
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (i, reference_fingerprint(text)) for i, text in rows
    )


def test_similarity_decreases_with_more_edits(spark):
    words = generate_text(1, 2000).split()
    other_words = generate_text(2, 2000).split()
    pairs = [
        (" ".join(words), " ".join(words[:prefix_len] + other_words[prefix_len:]))
        for prefix_len in (2000, 1900, 1500, 1000, 0)
    ]
    scores = compute_similarities(spark, [*pairs, ("", None), ("", "word")])
    assert scores[0] == 1 > scores[1] > scores[2] > scores[3] > 0.03 > scores[4]
    assert scores[5:] == [1, 0]


def test_similarity_is_sensitive_to_kmer_order_and_frequency(spark):
    parts = [generate_text(seed, 100) for seed in range(20)]
    shuffled = random.Random(1).sample(parts, len(parts))
    pairs = [(" ".join(parts), " ".join(shuffled)), ("ha ho " * 500, "ha ho " * 2000)]
    shuffled_score, repeated_score = compute_similarities(spark, pairs)
    assert 0.3 < shuffled_score < 0.7 and repeated_score < 0.2


@pytest.mark.parametrize(
    "method", [OrderMinHash(), OrderMinHash(k=5, tokens=CHARACTER_TOKENS)]
)
def test_tokenizes_text_without_whitespace(spark, method):
    text = "".join(
        chr(0x4E00 + offset) for offset in random.Random(2).choices(range(3000), k=800)
    )
    assert (
        0.7
        < compute_similarities(spark, [(text, text[:400] + text[420:])], method)[0]
        < 1
    )
