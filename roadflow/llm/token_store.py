"""Token ids stored as raw binary shards, with a minimal perfect hash index for key lookups.

A store is a directory containing:

- ``shard-*.bin``: raw little-endian token ids. In manifest order, the shards hold all documents
  sorted by ascending id, so a trainer can memory-map them directly.
- ``index-*.mph``: the index of one hash partition: an 8-byte length prefix, the serialized perfect
  hash, then one ``SLOT_DTYPE`` record per key. The keys themselves are not stored here.
- ``keys-*``: the keys as Parquet, for listing them.
- ``manifest.json``, written last. Every task attempt writes to a unique file name and the manifest
  lists only the attempts that Spark accepted, so executor loss cannot corrupt a store.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path
from typing import Self
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, octet_length
from tokenizers import Tokenizer

from roadflow.llm.arrays import (
    binary_array,
    bounded_slices,
    sizes_to_offsets,
    run_start_mask,
    run_offsets,
    split_text_batches,
)
from roadflow.llm.corpus import select_texts
from roadflow.llm.encoding import TextEncoder
from roadflow.llm.perfect_hash import MAX_LEVELS, PerfectHash, key_hashes
from roadflow.llm.workspace import freeing_shuffles, limit_text_batches
from roadflow.sources.storage import child, qualified_uri, read_document, write_document

MANIFEST = "manifest.json"

# Offsets and sizes are in tokens, not bytes.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("size", "<u4")]
)
FINGERPRINT_SEED = MAX_LEVELS
PARTITION_SEED = MAX_LEVELS + 1

LOCATION_SCHEMA = "doc_id long, copy long, shard long, offset long, size long"
PAYLOAD_SCHEMA = "doc_id long, copy long, start long, n_tokens long, ids binary"

TEXT_BATCH_BYTES = 4 * 1024**2
TOKEN_BATCH_SIZE = 2 * 1024**2
MIN_SHARD_BYTES = 1024**2


def _open_output(folder: str, filename: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    return fs.open_output_stream(child(path, filename))


def _open_input(folder: str, filename: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(folder)
    return fs.open_input_file(child(path, filename))


def _extract_keys(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack([rows["doc_id"].to_numpy(), rows["copy"].to_numpy()])


def _partition_ids(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    return (key_hashes(keys, PARTITION_SEED) % np.uint64(num_partitions)).astype(
        np.int64
    )


def _partition_column(num_partitions: int) -> Column:
    @arrow_udf("long")
    def index_partition(doc_ids: pa.Array, copies: pa.Array) -> pa.Array:
        return pa.array(
            _partition_ids(np.column_stack([doc_ids, copies]), num_partitions)
        )

    return index_partition("doc_id", "copy")


def _write_shard(
    folder: str,
    tokenizer: Broadcast,
    id_type: str,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize a sorted partition, stream it to a shard and yield each document's location."""
    chunks = split_text_batches(batches, TEXT_BATCH_BYTES)
    if (first_chunk := next(chunks, None)) is None:
        return
    encoder = TextEncoder(tokenizer.value)
    shard_id = TaskContext.get().partitionId()
    filename = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.bin"
    tokens_written = 0
    last_doc_id = None
    last_copy = 0
    with _open_output(folder, filename) as file:
        for chunk in chain([first_chunk], chunks):
            offsets, token_ids = encoder.encode(chunk["text"])
            file.write(np.insert(token_ids, offsets[1:], end_id).astype(id_type))

            doc_ids, row_indices = chunk["doc_id"].to_numpy(), np.arange(len(chunk))
            copies = row_indices - np.maximum.accumulate(
                row_indices * run_start_mask(doc_ids)
            )
            copies[doc_ids == last_doc_id] += last_copy + 1
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "copy": copies,
                    "shard": np.full(len(chunk), shard_id),
                    "offset": tokens_written + offsets[:-1] + row_indices,
                    "size": np.diff(offsets) + 1,
                    "file": pa.repeat(filename, len(chunk)),
                }
            )
            tokens_written, last_doc_id, last_copy = (
                tokens_written + len(token_ids) + len(chunk),
                doc_ids[-1],
                copies[-1],
            )


def _write_index(folder: str, locations: pa.Table) -> pa.Table:
    """Write the index file for one hash partition of the keys."""
    keys = _extract_keys(locations)
    perfect_hash = PerfectHash.build(keys)
    slots = np.zeros(len(keys), SLOT_DTYPE)
    slot_ids = perfect_hash.slots(keys)
    slots["fingerprint"][slot_ids] = key_hashes(keys, FINGERPRINT_SEED)
    for field in ("offset", "shard", "size"):
        slots[field][slot_ids] = locations[field].to_numpy()

    partition_id = locations["partition"][0].as_py()
    header = perfect_hash.to_bytes()
    filename = f"index-{partition_id:06d}-{uuid.uuid4().hex}.mph"
    with _open_output(folder, filename) as file:
        file.write(len(header).to_bytes(8, "little") + header + slots.tobytes())
    return pa.table({"partition": [partition_id], "file": [filename]})


@dataclass(frozen=True)
class TokenStore:
    """Reader for a committed store, keyed by ``doc_id`` and ``copy``, a 0-based occurrence index.

    The lists are indexed by shard or index partition; empty ones have no file.
    """

    folder: str
    id_type: str
    keys_name: str
    shard_files: list[str | None]
    shard_starts: list[int]
    index_files: list[str | None]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open the most recently committed store in ``folder``."""
        manifest = read_document(spark, folder, MANIFEST)
        if manifest is None:
            raise FileNotFoundError(f"{folder} holds no finished token store")
        return cls(qualified_uri(spark, folder), **manifest)

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        reader = spark.read.schema("doc_id long, copy long")
        return reader.parquet(child(unquote(self.folder), self.keys_name))

    def get(self, doc_id: int, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if missing. Takes four reads at any store size."""
        key = np.array([[doc_id, copy]])
        matches, slots = self._look_up(
            _partition_ids(key, len(self.index_files))[0], key
        )
        if not len(matches):
            return None
        return self._read(
            *(int(slots[0][field]) for field in ("shard", "offset", "size"))
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up one document per distinct key. Null or unknown keys are skipped.

        Returns ``doc_id``, ``copy``, ``start`` (the global token offset in the store), ``n_tokens``
        and ``ids``, encoded as little-endian unsigned 32-bit integers.
        """
        lookup_keys = keys.select(
            col("doc_id").cast("long"), col("copy").cast("long")
        ).dropna()
        return (
            lookup_keys.distinct()
            .withColumn("partition", _partition_column(len(self.index_files)))
            .groupBy("partition")
            .applyInArrow(lambda rows: self._places(rows), LOCATION_SCHEMA)
            .repartitionById(len(self.shard_files), col("shard").cast("int"))
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(self._payloads, PAYLOAD_SCHEMA)
        )

    def _look_up(
        self, partition_id: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys found in an index partition, and their slots."""
        empty_result = np.zeros(0, np.int64), np.zeros(0, SLOT_DTYPE)
        if self.index_files[partition_id] is None:
            return empty_result
        with _open_input(self.folder, self.index_files[partition_id]) as file:
            header = file.read(int.from_bytes(file.read(8), "little"))
            slot_ids = PerfectHash.from_bytes(header).slots(keys)
            candidates = np.flatnonzero(slot_ids >= 0)
            if not len(candidates):
                return empty_result
            start = int(slot_ids[candidates].min())
            end = int(slot_ids.max()) + 1
            file.seek(start * SLOT_DTYPE.itemsize, 1)
            slots = np.frombuffer(
                file.read((end - start) * SLOT_DTYPE.itemsize), SLOT_DTYPE
            )[slot_ids[candidates] - start]
        is_match = slots["fingerprint"] == key_hashes(
            keys[candidates], FINGERPRINT_SEED
        )
        return candidates[is_match], slots[is_match]

    def _places(self, lookup_keys: pa.Table) -> pa.Table:
        keys = _extract_keys(lookup_keys)
        matches, slots = self._look_up(lookup_keys["partition"][0].as_py(), keys)
        fields = {
            field: slots[field].astype(np.int64)
            for field in ("shard", "offset", "size")
        }
        return pa.table(
            {"doc_id": keys[matches, 0], "copy": keys[matches, 1], **fields}
        )

    def _read(self, shard_id: int, offset: int, size: int) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        with _open_input(self.folder, self.shard_files[shard_id]) as file:
            return np.frombuffer(
                file.read_at(size * itemsize, offset * itemsize), self.id_type, size
            )

    def _payloads(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read the token ids at sorted locations, coalescing contiguous ranges into one read."""
        shard_starts = np.array(self.shard_starts)
        for batch in batches:
            for rows in bounded_slices(batch["size"].to_numpy(), TOKEN_BATCH_SIZE):
                shard_ids, offsets, sizes = (
                    batch[field][rows].to_numpy()
                    for field in ("shard", "offset", "size")
                )
                bounds = sizes_to_offsets(sizes)
                runs = pairwise(run_offsets(shard_ids, offsets - bounds[:-1]))
                token_ids = [
                    self._read(shard_ids[a], offsets[a], bounds[b] - bounds[a])
                    for a, b in runs
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "copy": batch["copy"][rows],
                        "start": shard_starts[shard_ids] + offsets,
                        "n_tokens": sizes,
                        "ids": binary_array(
                            bounds, np.concatenate(token_ids, dtype="<u4")
                        ),
                    }
                )


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 256 * 1024**2,
    index_keys: int = 250_000,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id`` and write the tokens in ``doc_id`` order.

    ``tokenizer_file`` is a local ``tokenizers`` JSON file. Token ids are stored as uint16 if they
    all fit, otherwise as uint32. A shard holds up to about ``shard_bytes`` of text and an index
    file about ``index_keys`` keys. ``folder`` must be on a file system that PyArrow can access from
    every executor.

    A null or empty text is stored as just ``end_id``. Rows that share an id, such as documents
    upsampled in a data mix, are all stored, as copies 0, 1, ... ordered by text. Rows with a null
    id are dropped, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    limit_text_batches(spark)
    uri = qualified_uri(spark, folder)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = "<u2" if max_token_id < 2**16 else "<u4"

    texts = select_texts(docs).filter(col("doc_id").isNotNull())
    num_rows, text_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    parallelism = min(
        spark.sparkContext.defaultParallelism, (text_bytes or 0) // MIN_SHARD_BYTES
    )
    num_shards = max(1, parallelism, -(-(text_bytes or 0) // shard_bytes))
    num_partitions = max(1, parallelism, -(-num_rows // index_keys))

    keys_name = f"keys-{uuid.uuid4().hex}"
    keys_schema = f"{LOCATION_SCHEMA}, file string"
    write_shard = partial(
        _write_shard, uri, spark.sparkContext.broadcast(tokenizer_json), id_type, end_id
    )
    with freeing_shuffles(spark):
        sorted_texts = texts.repartitionByRange(
            num_shards, "doc_id"
        ).sortWithinPartitions("doc_id", "text")
        sorted_texts.mapInArrow(write_shard, keys_schema).write.parquet(
            child(folder, keys_name)
        )
    locations = spark.read.schema(keys_schema).parquet(child(folder, keys_name))

    shard_stats = (
        locations.groupBy("shard", "file").agg(F.sum("size").alias("ids")).collect()
    )
    shard_files = {row.shard: row.file for row in shard_stats}
    shard_sizes = {row.shard: row.ids for row in shard_stats}
    shard_ids = range(max(shard_files, default=0) + 1)
    index_files = dict(
        locations.drop("file")
        .withColumn("partition", _partition_column(num_partitions))
        .groupBy("partition")
        .applyInArrow(
            lambda rows: _write_index(uri, rows), "partition long, file string"
        )
        .collect()
    )
    manifest = {
        "id_type": id_type,
        "keys_name": keys_name,
        "shard_files": [shard_files.get(shard_id) for shard_id in shard_ids],
        "shard_starts": sizes_to_offsets(
            [shard_sizes.get(shard_id, 0) for shard_id in shard_ids]
        ).tolist(),
        "index_files": [
            index_files.get(partition_id) for partition_id in range(num_partitions)
        ],
    }
    write_document(spark, folder, MANIFEST, manifest)
    return TokenStore.open(spark, folder)
