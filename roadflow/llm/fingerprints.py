"""Order MinHash fingerprints (Marçais et al., 2019), using only Spark's built-in functions.

Each k-mer of a text is tagged with its occurrence number, so repeats become distinct elements. The
elements with the smallest hashes are sorted by text position, and that tuple is hashed. Two texts
match on a tuple only if they contain its k-mers in the same order. Unlike with plain MinHash,
reordering text therefore lowers the similarity, just as it raises the edit distance.

All tuples share one hash, whose leading bits partition the elements into bins (Li et al., 2012).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from roadflow.functions.barrier import let
from roadflow.llm.corpus import spread, select_texts

# Token patterns. Scripts written without spaces and very long words are split into short tokens.
WORD_TOKENS = r"[^\s\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}]{1,24}|\S"
CHARACTER_TOKENS = r"(?s)."

# An element is a sortable long: a hash in the high bits and its text position in the low bits.
POSITION_BITS = 28
HASH_BITS = 64 - POSITION_BITS
POSITION_MASK = 2**POSITION_BITS - 1

# A fingerprint has one entry per non-empty bin: two hex digits for the bin index and eight for the
# tuple hash.
ENTRY = "[0-9a-f]{10}"


def _pack_hash_position(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(~POSITION_MASK).bitwiseOR(position.cast("long"))


def _unpack_hash(element: Column) -> Column:
    return shiftright(element, POSITION_BITS)


def _unpack_position(element: Column) -> Column:
    return element.bitwiseAND(POSITION_MASK).cast("int")


def _prefix_differs(element: Column, previous: Column, prefix_bits: int) -> Column:
    """Return whether two elements differ in their leading bits, or either is null."""
    return ~shiftrightunsigned(
        element.bitwiseXOR(previous), 64 - prefix_bits
    ).eqNullSafe(0)


def _group_by_prefix(ordered: Column, prefix_bits: int) -> Column:
    """Group sorted elements into arrays by their leading bits. Each array is expensive to build."""

    def split_groups(elements: Column) -> Column:
        def get_group_start(element: Column, i: Column) -> Column:
            return when(_prefix_differs(element, get(elements, i - 1), prefix_bits), i)

        def slice_groups(starts: Column) -> Column:
            return transform(
                starts,
                lambda start, i: F.slice(
                    elements,
                    start + 1,
                    coalesce(get(starts, i + 1), size(elements)) - start,
                ),
            )

        return let(array_compact(transform(elements, get_group_start)), slice_groups)

    return let(ordered, split_groups)


def _rehash_repeats(ordered: Column) -> Column:
    """Rehash each duplicate in the sorted k-mers with its occurrence number, then sort again."""

    def is_first(element: Column, i: Column) -> Column:
        return _prefix_differs(element, get(ordered, i - 1), HASH_BITS)

    def rehash(element: Column, occurrence: Column) -> Column:
        return _pack_hash_position(
            xxhash64(_unpack_hash(element), occurrence), _unpack_position(element)
        )

    repeats = _group_by_prefix(
        F.filter(ordered, lambda element, i: ~is_first(element, i)), HASH_BITS
    )
    rehashed = flatten(transform(repeats, lambda group: transform(group, rehash)))
    return sort_array(concat(F.filter(ordered, is_first), rehashed))


@dataclass(frozen=True)
class OrderMinHash:
    """Builds fingerprints of ``2**bin_bits`` tuples of ``tuple_size`` k-mers of ``k`` tokens."""

    k: int = 2
    tuple_size: int = 2
    bin_bits: int = 6
    tokens: str = WORD_TOKENS
    seed: int = 42

    def __post_init__(self) -> None:
        if not (self.k >= 1 and self.tuple_size >= 1 and 1 <= self.bin_bits <= 8):
            raise ValueError(
                "k and tuple_size must be positive, and bin_bits from 1 to 8"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text as a hex string.

        A k-mer starts at every token, so the trailing k-mers are truncated. Returns "" if the text
        is null or has no tokens.
        """

        def sketch_tokens(tokens: Column) -> Column:
            def hash_kmer(token: Column, i: Column) -> Column:
                next_tokens = (get(tokens, i + offset) for offset in range(1, self.k))
                return _pack_hash_position(
                    xxhash64(lit(self.seed), token, *next_tokens), i
                )

            return self._sketch(transform(tokens, hash_kmer))

        non_null_text = coalesce(text, lit(""))
        return let(
            regexp_extract_all(non_null_text, lit(self.tokens), 0), sketch_tokens
        )

    def _sketch(self, kmers: Column) -> Column:
        def select_smallest_per_bin(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda x, i: _prefix_differs(
                    x, get(ordered, i - self.tuple_size), self.bin_bits
                ),
            )

        def encode_bin(elements: Column) -> Column:
            in_text_order = array_sort(
                elements, lambda a, b: _unpack_position(a) - _unpack_position(b)
            )
            tuple_hash = xxhash64(transform(in_text_order, _unpack_hash))
            bin_prefix = shiftleft(
                shiftrightunsigned(elements[0], 64 - self.bin_bits), 32
            )
            return lpad(F.hex(bin_prefix + shiftrightunsigned(tuple_hash, 32)), 10, "0")

        selected = let(let(sort_array(kmers), _rehash_repeats), select_smallest_per_bin)
        entries = transform(_group_by_prefix(selected, self.bin_bits), encode_bin)
        return lower(array_join(sort_array(entries), ""))


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of non-empty bins that match, or 1 if both fingerprints are empty."""
    left, right = (regexp_extract_all(side, lit(ENTRY), 0) for side in (first, second))
    bins = array_distinct(
        transform(concat(left, right), lambda entry: entry.substr(1, 2))
    )
    n_matches = size(array_intersect(left, right))
    return when(first == second, 1.0).otherwise(try_divide(n_matches, size(bins)))


def fingerprint_documents(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including null and duplicate ids."""
    fingerprint = hasher.fingerprint(col("text"))
    return spread(select_texts(docs)).select("doc_id", fingerprint.alias("fingerprint"))
