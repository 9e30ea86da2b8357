"""Passage blocks, and a request/response shuffle for looking up suffixes across blocks.

A row per suffix would cost several times the suffix's few bytes of payload. Instead, each block
batches its distinct suffixes into one row per group. Responses preserve request order, so positions
are never shuffled. Even a very frequent suffix is sent to its group only once per block.

Integers are stored and shuffled as byte planes: all least significant bytes first, then the next
bytes, and so on. Planes that are unused, or nearly constant over sorted values, compress to almost
nothing.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from roadflow.llm.arrays import binary_array, sizes_to_offsets, run_offsets, split_bytes
from roadflow.llm.workspace import Workspace
from roadflow.memory import release_freed_memory

BLOCK_SCHEMA = "block long, state array<array<binary>>"
REPEAT_SPAN_SCHEMA = "item long, start int, end int"

# The group ID of each request, in ascending order, and the request columns by name.
BlockRequests = tuple[np.ndarray, dict[str, np.ndarray]]


def _to_byte_planes(values: np.ndarray, width: int) -> list[np.ndarray]:
    if width == 1:
        return [values.astype(np.uint8)]
    itemsize = values.itemsize if values.itemsize >= width else 8
    data = np.ascontiguousarray(values, f"<i{itemsize}").view(np.uint8)
    return [data[plane::itemsize].copy() for plane in range(width)]


def _from_byte_planes(planes: list[np.ndarray]) -> np.ndarray:
    itemsize = 1 << (len(planes) - 1).bit_length()
    values = planes[0].astype(f"<u{itemsize}")
    for byte_index, plane in enumerate(planes[1:], start=1):
        if plane.max(initial=0):
            values.view(np.uint8)[byte_index::itemsize] = plane
    return values.astype(np.uint64, copy=False).view(np.int64)


def _compress_integers(values: np.ndarray) -> list[bytes]:
    width = -(-int(values.view(f"u{values.itemsize}").max(initial=1)).bit_length() // 8)
    return [
        zstandard.compress(plane, level=1) for plane in _to_byte_planes(values, width)
    ]


def _decompress_integers(packed: list[bytes]) -> np.ndarray:
    return _from_byte_planes(
        [np.frombuffer(zstandard.decompress(data), np.uint8) for data in packed]
    )


@dataclass(frozen=True)
class _BytePlaneLists:
    """Codec that stores lists of ``width``-byte integers as one binary column per byte plane."""

    name: str
    width: int

    @property
    def columns(self) -> list[str]:
        return [f"{self.name}_{plane}" for plane in range(self.width)]

    def write(self, offsets: np.ndarray, values: np.ndarray) -> dict[str, pa.Array]:
        planes = _to_byte_planes(values, self.width)
        return {
            name: binary_array(offsets, plane)
            for name, plane in zip(self.columns, planes)
        }

    def read(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        offsets, planes = zip(
            *(split_bytes(table[name].combine_chunks()) for name in self.columns)
        )
        return offsets[0], _from_byte_planes(planes)


def _message_schema(*codecs: _BytePlaneLists) -> str:
    plane_fields = (f"{name} binary" for codec in codecs for name in codec.columns)
    return ", ".join(["block long", "group long", *plane_fields])


@dataclass(frozen=True)
class Block:
    """Concatenated passages, each followed by a separator.

    ``items``, ``sizes`` and ``copies`` have one entry per passage. ``codes`` has one entry per
    position: 0 for a separator, otherwise a 1-based index into the distinct values in ``names``.
    """

    items: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    codes: np.ndarray
    names: np.ndarray

    @classmethod
    def of(
        cls,
        passages: pa.Table,
        offsets: np.ndarray,
        codes: np.ndarray,
        names: np.ndarray,
    ) -> Self:
        """Build a block from passage catalog rows and the offsets and codes of their tokens."""
        items = passages["item"].to_numpy()
        copies = passages["copies"].to_numpy()
        return cls(
            items, np.diff(offsets), copies, np.insert(codes, offsets[1:], 0), names
        )

    @classmethod
    def load(cls, state: pa.ListScalar) -> Self:
        """Deserialize a block written by :meth:`state`."""
        *arrays, name_deltas = map(_decompress_integers, state.as_py())
        return cls(*arrays, np.cumsum(name_deltas))

    def state(self) -> pa.Array:
        """Serialize the block to a single-row column, delta-encoding the sorted ``names``."""
        *arrays, names = (getattr(self, field.name) for field in fields(self))
        return pa.array(
            [
                [
                    *map(_compress_integers, arrays),
                    _compress_integers(np.diff(names, prepend=0)),
                ]
            ]
        )

    def is_repeated(self, positions: np.ndarray, class_ids: np.ndarray) -> np.ndarray:
        """Flag the position classes that occur more than once, counting duplicate passages."""
        return (
            np.bincount(class_ids, np.repeat(self.copies, self.sizes + 1)[positions])
            > 1
        )

    def runs(self, positions: np.ndarray) -> pa.Table:
        """Merge ascending positions into contiguous spans per passage (``REPEAT_SPAN_SCHEMA``)."""
        run_bounds = run_offsets(positions - np.arange(len(positions)))
        run_starts = positions[run_bounds[:-1]]
        passage_offsets = sizes_to_offsets(self.sizes + 1)
        passage_indices = np.searchsorted(passage_offsets, run_starts, "right") - 1
        starts = (run_starts - passage_offsets[passage_indices]).astype(np.int32)
        ends = starts + np.diff(run_bounds).astype(np.int32)
        return pa.table(
            {"item": self.items[passage_indices], "start": starts, "end": ends}
        )


def map_blocks(
    blocks: DataFrame, func: Callable[[int, Block], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func(block_id, block)`` to each block and return the resulting rows."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, state in zip(batch["block"], batch["state"]):
                yield from func(block_id.as_py(), Block.load(state)).to_batches()
        release_freed_memory()

    return blocks.select("block", "state").mapInArrow(map_batches, schema)


def exchange_requests(
    workspace: Workspace,
    blocks: DataFrame,
    ask: Callable[[Block], BlockRequests],
    widths: dict[str, int],
    answer: Callable[..., np.ndarray],
    conclude: Callable[[int, Block, np.ndarray], pa.Table],
    schema: str,
    response_bytes: int = 8,
) -> DataFrame:
    """Shuffle each block's requests to their groups, then shuffle the responses back.

    ``ask`` builds a block's requests, and ``widths`` maps each request column to its byte width.
    ``answer`` takes a group ID and those columns, and returns one integer of ``response_bytes``
    bytes per request. ``conclude`` takes a block ID, the block and its responses, and produces rows
    matching ``schema``, which are returned as a workspace table.
    """
    request_codecs = [_BytePlaneLists(*column) for column in widths.items()]
    response_codec = _BytePlaneLists("answer", response_bytes)

    def build_requests(block_id: int, block: Block) -> pa.Table:
        groups, values = ask(block)
        offsets = run_offsets(groups)
        columns = {
            "block": np.full(len(offsets) - 1, block_id),
            "group": groups[offsets[:-1]],
        }
        for codec in request_codecs:
            columns |= codec.write(offsets, values[codec.name])
        return pa.table(columns)

    def handle_requests(rows: pa.Table) -> pa.Table:
        offsets, values = zip(*(codec.read(rows) for codec in request_codecs))
        columns = response_codec.write(
            offsets[0], answer(rows["group"][0].as_py(), *values)
        )
        return pa.table({"block": rows["block"], "group": rows["group"], **columns})

    def handle_responses(rows: pa.Table) -> pa.Table:
        _, values = response_codec.read(rows.sort_by("group"))
        return conclude(
            rows["block"][0].as_py(), Block.load(rows["state"].drop_null()[0]), values
        )

    requests = map_blocks(blocks, build_requests, _message_schema(*request_codecs))
    # Materialize responses so the request shuffle files can be freed before shuffling the blocks.
    responses = workspace.table(
        requests.groupBy("group").applyInArrow(
            handle_requests, _message_schema(response_codec)
        )
    )
    combined = blocks.select("block", "state").unionByName(
        responses, allowMissingColumns=True
    )
    return workspace.replace(
        responses, combined.groupBy("block").applyInArrow(handle_responses, schema)
    )
