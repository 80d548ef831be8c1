"""Join billions of integer keys against a sharded table, shuffling only a few bytes per key.

With one row per n-gram, every shuffle would be several times the size of the corpus. Instead, each
corpus chunk sorts and deduplicates its keys and sends one compressed request block to each shard.
The shard returns one response block per request block, which is shuffled back to its chunk. Even a
hot key that makes up a third of the corpus therefore costs only one entry per chunk.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, octet_length

from riskloom.llm.frames import materialize_and_clean_shuffle
from riskloom.llm.texts import offsets

Columns = Sequence[np.ndarray]

BLOCK_SCHEMA = "shard int, chunk long, block binary"

# A stored shard is replicated to one additional task per this many bytes of requests.
REQUEST_BYTES_PER_TASK = 4 << 20


class LookupRequests(NamedTuple):
    """A chunk's requests: rows of ``keys``, each with a target ``shard`` and a ``count`` to add."""

    keys: Columns
    shard: np.ndarray
    count: np.ndarray


def pack(columns: Columns) -> bytes:
    """Compress equal-length columns of non-negative integers, one byte plane at a time."""
    widths = [(int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns]
    n_rows = len(columns[0])
    compressor = zstandard.ZstdCompressor(level=1).compressobj(n_rows * sum(widths))
    parts = [n_rows.to_bytes(8, "little"), bytes([len(widths), *widths])]
    for column, width in zip(columns, widths):
        column_bytes = np.ascontiguousarray(column).view(np.uint8)
        for byte_index in range(width):
            parts.append(
                compressor.compress(column_bytes[byte_index :: column.itemsize].copy())
            )
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def unpack(block: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decompress a block written by ``pack`` into a matrix with one row per original column."""
    n_rows = int.from_bytes(block[:8], "little")
    header_size = 9 + block[8]
    widths = block[9:header_size]
    raw = np.frombuffer(zstandard.decompress(block[header_size:]), np.uint8)
    byte_planes = iter(raw.reshape(sum(widths), n_rows))
    columns = np.zeros((len(widths), n_rows), dtype)
    for column, width in zip(columns, widths):
        for byte_index in range(width):
            column.view(np.uint8)[byte_index :: column.itemsize] = next(byte_planes)
    return columns


def distinct_rows(columns: Columns) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows and the inverse index mapping each input row to them."""
    n_rows = len(columns[0])
    order, digit_bits = np.arange(n_rows), 63 - n_rows.bit_length()
    # Sorting values with their index packed into the low bits is three times as fast as argsort.
    for digit in _radix_digits(columns, digit_bits):
        order = order[
            np.sort(digit[order] << 63 - digit_bits | np.arange(n_rows))
            & (1 << 63 - digit_bits) - 1
        ]
    sorted_columns = [column[order] for column in columns]
    is_first = np.arange(n_rows) == 0
    for column in sorted_columns:
        is_first[1:] |= column[1:] != column[:-1]
    inverse = np.empty(n_rows, np.int64)
    inverse[order] = is_first.cumsum() - 1
    return [column[is_first] for column in sorted_columns], inverse


def _radix_digits(columns: Columns, digit_bits: int) -> Iterator[np.ndarray]:
    """Split each row into radix digits of ``digit_bits`` bits, least significant first."""
    digit, used_bits = 0, 0
    for column in reversed(columns):
        column_bits = int(column.max(initial=0)).bit_length()
        while used_bits + column_bits > digit_bits:
            free_bits = digit_bits - used_bits
            yield digit | (column & (1 << free_bits) - 1) << used_bits
            column = column >> free_bits
            column_bits = column_bits - free_bits
            digit = 0
            used_bits = 0
        digit = digit | column << used_bits
        used_bits = used_bits + column_bits
    yield digit


def _delta_encode(keys: Columns, block_starts: np.ndarray) -> Iterator[np.ndarray]:
    """Delta-encode each column of sorted rows where all earlier columns match the previous row."""
    same_prefix = np.ones(len(keys[0]), bool)
    same_prefix[block_starts] = False
    for column in keys:
        deltas = column - np.roll(column, 1) * same_prefix
        same_prefix &= deltas == 0
        yield deltas


def _delta_decode(columns: Columns, block_starts: np.ndarray) -> Iterator[np.ndarray]:
    is_restart = np.zeros(len(columns[0]), bool)
    is_restart[block_starts] = True
    for deltas in columns:
        totals = deltas.cumsum()
        starts = np.flatnonzero(is_restart)
        yield totals - (totals[starts] - deltas[starts]).repeat(
            np.diff(starts, append=len(deltas))
        )
        is_restart |= deltas != 0


def send_requests(
    chunks: DataFrame, build_requests: Callable[[dict], LookupRequests]
) -> DataFrame:
    """Apply ``build_requests`` to each chunk and return one block per ``chunk`` and ``shard``."""

    def encode_chunk(chunk: dict) -> pa.RecordBatch:
        requests = build_requests(chunk)
        (shard, *keys), inverse = distinct_rows([requests.shard, *requests.keys])
        block_starts = np.flatnonzero(np.diff(shard, prepend=-1))
        columns = [
            *_delta_encode(keys, block_starts),
            np.bincount(inverse, requests.count).astype(np.int64),
        ]
        spans = pairwise([*block_starts, len(shard)])
        packed = [
            pack([column[start:end] for column in columns]) for start, end in spans
        ]
        id_columns = {
            "shard": shard[block_starts].astype(np.int32),
            "chunk": [chunk["chunk"]] * len(packed),
        }
        return pa.record_batch({**id_columns, "block": packed})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                encode_chunk(batch.slice(row, 1).to_pylist()[0])
                for row in range(len(batch))
            )

    return chunks.mapInArrow(encode_partition, BLOCK_SCHEMA)


class _ShardRequests:
    """A shard's request blocks, decoded to sorted distinct ``keys`` and their summed ``counts``."""

    def __init__(self, blocks: pa.Table):
        self.senders = blocks.select(["shard", "chunk"])
        unpacked = [unpack(block.as_py()) for block in blocks["block"]]
        self.bounds = offsets([part.shape[1] for part in unpacked])
        unpacked = np.hstack(unpacked)
        self.keys, self.places = distinct_rows(
            list(_delta_decode(unpacked[:-1], self.bounds[:-1]))
        )
        self.counts = np.bincount(self.places, unpacked[-1]).astype(np.int64)

    def reply(self, results: Columns) -> pa.Table:
        indices_per_block = (
            self.places[start:end] for start, end in pairwise(self.bounds)
        )
        packed = [
            pack([column[indices] for column in results])
            for indices in indices_per_block
        ]
        return self.senders.append_column("block", pa.array(packed, pa.binary()))


def build_shards_and_look_up(
    requests: DataFrame,
    n_shards: int,
    build_shard: Callable[[int, Columns, np.ndarray], tuple[bytes, np.ndarray]],
    look_up: Callable[[bytes, Columns], Columns],
) -> tuple[DataFrame, DataFrame]:
    """Build each shard from the counts in its requests, then serve those same requests from it.

    ``build_shard`` maps a shard's id, keys and counts to the serialized shard (``image``) and its
    statistics (``figures``). Returns a DataFrame of those and a DataFrame of responses.
    """

    def build_and_serve(blocks: pa.Table) -> pa.Table:
        shard_requests = _ShardRequests(blocks)
        shard = blocks["shard"][:1]
        image, stats = build_shard(
            shard[0].as_py(), shard_requests.keys, shard_requests.counts
        )
        stats = pa.array([stats], pa.list_(pa.int64()))
        shard_row = pa.table({"shard": shard, "block": [image], "figures": stats})
        responses = shard_requests.reply(look_up(image, shard_requests.keys))
        return pa.concat_tables([responses, shard_row], promote_options="default")

    by_shard = requests.repartitionById(n_shards, "shard").groupBy("shard")
    results = materialize_and_clean_shuffle(
        by_shard.applyInArrow(build_and_serve, f"{BLOCK_SCHEMA}, figures array<long>")
    )
    shard_images = results.filter("chunk is null").selectExpr(
        "shard", "block as image", "figures"
    )
    return shard_images, results.filter("chunk is not null").drop("figures")


def look_up_in_shards(
    requests: DataFrame,
    shard_images: DataFrame,
    look_up: Callable[[bytes, Columns], Columns],
    width: int,
) -> DataFrame:
    """Look up ``width`` result columns per key in stored shards. An empty shard returns zeros."""

    def serve_requests(blocks: pa.Table, stored_shard: pa.Table) -> pa.Table:
        if not blocks:
            return blocks.select(["shard", "chunk", "block"])
        shard_requests = _ShardRequests(blocks)
        defaults = np.zeros((width, len(shard_requests.counts)), np.uint8)
        return shard_requests.reply(
            look_up(stored_shard["image"][0].as_py(), shard_requests.keys)
            if stored_shard
            else defaults
        )

    requests = materialize_and_clean_shuffle(requests)
    n_replicas = ceil(F.sum(octet_length("block")) / REQUEST_BYTES_PER_TASK).alias(
        "copies"
    )
    replica_counts = materialize_and_clean_shuffle(
        requests.groupBy("shard").agg(n_replicas)
    )
    salted_requests = requests.join(replica_counts, "shard").selectExpr(
        "*", "pmod(xxhash64(chunk), copies) copy"
    )
    replicas = shard_images.join(replica_counts, "shard").selectExpr(
        "shard", "image", "explode(sequence(0, copies - 1)) as copy"
    )
    cogrouped = salted_requests.groupBy("shard", "copy").cogroup(
        replicas.groupBy("shard", "copy")
    )
    return materialize_and_clean_shuffle(
        cogrouped.applyInArrow(serve_requests, BLOCK_SCHEMA)
    )


def receive_responses(
    chunks: DataFrame,
    responses: DataFrame,
    n_partitions: int,
    build_requests: Callable[[dict], LookupRequests],
    build_output: Callable[[dict, Columns], pa.Table],
    schema: str,
    dtype: type = np.int64,
) -> DataFrame:
    """Apply ``build_output`` to each chunk and its responses, restored to request order."""

    def process_chunk(chunk_table: pa.Table, blocks: pa.Table) -> pa.Table:
        (chunk,) = chunk_table.to_pylist()
        keys, shard, _ = build_requests(chunk)
        _, inverse = distinct_rows([shard, *keys])
        unpacked = [
            unpack(block.as_py(), dtype) for block in blocks.sort_by("shard")["block"]
        ]
        return build_output(chunk, [column[inverse] for column in np.hstack(unpacked)])

    left, right = (
        df.repartition(n_partitions, "chunk").groupBy("chunk")
        for df in (chunks, responses)
    )
    return left.cogroup(right).applyInArrow(process_chunk, schema)
