"""Tests for the perfect hash, the text encoder and lossless token store round trips."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadflow.llm import encoding, queries
from roadflow.llm.perfect_hash import PerfectHash
from roadflow.llm.token_store import TokenStore, write_token_store
from tests.llm.support import collect_by_id, make_df, generate_text, read_texts

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    " ",
    "e",
    "́",
    "'s",
    "Σ",
    "İ",
    "7",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


def tokenizer_file(name=queries.TOKENIZER_NAME):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
def encoder(request):
    text_encoder = encoding.TextEncoder(Path(tokenizer_file(request.param)).read_text())
    assert text_encoder.by_word == (request.param == queries.TOKENIZER_NAME)
    return text_encoder


@pytest.mark.parametrize("count", [0, 1, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.column_stack([np.arange(count) // 2 * -(2**40), np.arange(count) % 2])
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert len(serialized) <= 24 + count / 2


def test_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.zeros((2, 2), np.int64))


@settings(deadline=None)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=4))
def test_encoder_matches_whole_text_tokenization(encoder, texts):
    offsets, ids = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [reference_token_ids(encoder.tokenizer, text) for text in texts]


def test_word_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(encoding, "MOST_REMEMBERED_WORDS", 30)
    for text in (generate_text(seed, 20) for seed in range(6)):
        assert encoder.encode(pa.array([text]))[1].tolist() == reference_token_ids(
            encoder.tokenizer, text
        )


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_round_trip_with_edge_case_rows(spark, tmp_path, end_id, id_type):
    rows = [(doc_id * 7, generate_text(doc_id, 30)) for doc_id in range(60, 1, -1)]
    rows += [
        (-5, None),
        (1, ""),
        (14, "a second text"),
        (14, "a second text"),
        (2**62, generate_text(1, 40_000)),
    ]
    store_dir = tmp_path / "my störe"
    tokenizer = Tokenizer.from_file(tokenizer_file())
    docs = make_df(spark, [*rows, (None, "no id")])
    write_token_store(
        docs,
        str(store_dir),
        tokenizer_file(),
        end_id,
        shard_bytes=50_000,
        index_keys=20,
    )
    store = TokenStore.open(spark, str(store_dir))

    expected, token_stream = {}, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0], row[1] or "")):
        ids = [*reference_token_ids(tokenizer, text), end_id]
        expected[doc_id, sum(key[0] == doc_id for key in expected)] = (
            len(token_stream),
            ids,
        )
        token_stream += ids
    shards = [
        np.fromfile(store_dir / name, id_type) for name in store.shard_files if name
    ]
    assert len(shards) > 2 and np.concatenate(shards).tolist() == token_stream

    unknown_keys = spark.createDataFrame(
        [(3, 0), (14, 3), (None, 0)], "doc_id long, copy long"
    )
    fetched = store.fetch(store.keys(spark).union(unknown_keys)).collect()
    assert {
        (r.doc_id, r.copy): (r.start, np.frombuffer(r.ids, "<u4").tolist())
        for r in fetched
    } == expected
    assert all(store.get(*key).tolist() == ids for key, (_, ids) in expected.items())
    assert all(store.get(doc_id) is None for doc_id in range(1000, 1300))


def test_open_fails_without_manifest(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TokenStore.open(spark, str(tmp_path))


def test_token_shards_query_matches_tokenizer(spark, supplied_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = {}
    start = 0
    for doc_id, text in sorted(read_texts(supplied_dir).items()):
        ids = np.array([*reference_token_ids(tokenizer, text), 2], "<u4")
        expected[doc_id] = start, len(ids), zlib.crc32(ids.tobytes())
        start += len(ids)
    assert (
        collect_by_id(
            queries.token_shards(spark, supplied_dir), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )
