"""Build a sharded vocabulary and encode a corpus as chunks of word ids.

Text is ASCII-lowercased and split on ASCII whitespace, and each text gets an end-of-text token.
Tokens are identified by 63-bit hashes. Frequent tokens get small ids, which compress well.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from riskloom.llm.exchange import (
    Columns,
    LookupRequests,
    look_up_in_shards,
    build_shards_and_look_up,
    pack,
    receive_responses,
    send_requests,
    unpack,
)
from riskloom.llm.frames import materialize_and_clean_shuffle
from riskloom.llm.texts import Texts, Words, as_bytes, distinct_slices, offsets
from riskloom.runtime.workspace import get_parallelism

# ``codes`` packs each token's index into the chunk-local ``words`` dictionary. The end-of-text
# token is stored before a text's words, where it also serves as context for the first word.
CHUNK_SCHEMA = """chunk long, doc_ids array<long>, trains array<boolean>, lengths array<long>,
    n_tokens long, n_words long, codes binary, words binary"""

# Per-row overhead added to each text's size, which bounds the number of empty texts in a chunk.
ROW_BYTES = 64


@dataclass
class Vocabulary:
    """A vocabulary of ``size`` distinct tokens, partitioned into ``shards``.

    ``images`` holds the serialized shards, and ``tokens`` is the total training token count.
    """

    images: DataFrame
    shards: int
    size: int
    tokens: int


@dataclass
class Corpus:
    """Encoded chunks whose ``words`` hold ids and training counts, both 0 if out of vocabulary."""

    chunks: DataFrame
    n_chunks: int
    n_tokens: int


def learn_vocabulary(
    docs: DataFrame, is_train: Column, chunk_bytes: int, entries_per_shard: int
) -> tuple[Vocabulary, Corpus]:
    """Build a vocabulary from the documents matching ``is_train``, then encode all documents."""
    chunks, n_chunks, n_tokens, n_words = _tokenise_documents(
        docs, is_train, chunk_bytes
    )
    shards = max(
        math.ceil(n_words / entries_per_shard), get_parallelism(docs.sparkSession)
    )

    def build_shard(
        shard: int, keys: Columns, counts: np.ndarray
    ) -> tuple[bytes, np.ndarray]:
        hashes = keys[0][counts > 0]
        counts = counts[counts > 0]
        ids = _frequency_ranks(counts) * shards + shard + 1
        return pack([np.diff(hashes, prepend=0), ids, counts]), np.array(
            [len(ids), counts.sum()]
        )

    requests = send_requests(chunks, partial(_build_word_requests, shards))
    images, responses = build_shards_and_look_up(
        requests, shards, build_shard, _look_up_words
    )
    size, tokens = images.selectExpr("sum(figures[0])", "sum(figures[1])").first()
    vocabulary = Vocabulary(images.drop("figures"), shards, size or 0, tokens or 0)
    return vocabulary, Corpus(
        _with_ids(chunks, responses, n_chunks, shards), n_chunks, n_tokens
    )


def encode_corpus(docs: DataFrame, vocabulary: Vocabulary, chunk_bytes: int) -> Corpus:
    """Encode documents with an existing vocabulary."""
    chunks, n_chunks, n_tokens, _ = _tokenise_documents(docs, lit(False), chunk_bytes)
    requests = send_requests(chunks, partial(_build_word_requests, vocabulary.shards))
    responses = look_up_in_shards(requests, vocabulary.images, _look_up_words, width=2)
    return Corpus(
        _with_ids(chunks, responses, n_chunks, vocabulary.shards), n_chunks, n_tokens
    )


def _tokenise_documents(docs: DataFrame, is_train: Column, chunk_bytes: int) -> tuple:
    """Return chunks whose ``words`` hold hashes and counts, plus chunk, token and word totals."""

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_chunk_id = TaskContext.get().partitionId() << 32
        for chunk_id, rows in enumerate(_rebatch(batches, chunk_bytes), first_chunk_id):
            yield _to_record_batch(_tokenise_chunk(rows) | {"chunk": chunk_id})

    rows = docs.select(
        col("doc_id").cast("long"),
        "text",
        coalesce(is_train, lit(False)).alias("trains"),
    )
    chunks = materialize_and_clean_shuffle(
        rows.mapInArrow(tokenise_partition, CHUNK_SCHEMA)
    )
    totals = chunks.selectExpr("count(*)", "sum(n_tokens)", "sum(n_words)").first()
    return chunks, *(total or 0 for total in totals)


def _rebatch(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[pa.Table]:
    """Regroup rows into tables, each ending with the row that brings it to ``chunk_bytes``."""
    pending, remaining_bytes = [], chunk_bytes
    for batch in batches:
        bounds = offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        )
        start = 0
        while (end := np.searchsorted(bounds, bounds[start] + remaining_bytes)) <= len(
            batch
        ):
            yield pa.Table.from_batches([*pending, batch[start:end]])
            pending = []
            remaining_bytes = chunk_bytes
            start = end
        pending.append(batch.take(np.arange(start, len(batch))))
        remaining_bytes -= bounds[-1] - bounds[start]
    if remaining_bytes < chunk_bytes:
        yield pa.Table.from_batches(pending)


def _tokenise_chunk(rows: pa.Table) -> dict:
    words = Words(Texts([text.lower() for text in as_bytes(rows["text"])]))
    distinct, codes = distinct_slices(words.packed, offsets(words.ends - words.starts))
    # Words are never empty, so the empty string is a safe end-of-text sentinel.
    hashes = (
        np.fromiter(map(xxhash.xxh3_64_intdigest, [*distinct, b""]), np.uint64) >> 1
    )
    codes = np.insert(codes, words.bounds[:-1], len(distinct))
    lengths = words.counts + 1
    is_train = rows["trains"].to_numpy()
    ranks = _frequency_ranks(np.bincount(codes))
    word_table = np.empty((2, len(ranks)), np.int64)
    word_table[0, ranks] = hashes
    word_table[1, ranks] = np.bincount(
        codes[is_train.repeat(lengths)], minlength=len(ranks)
    )
    return {
        "doc_ids": rows["doc_id"].to_pylist(),
        "trains": is_train,
        "lengths": lengths,
        "n_tokens": len(codes),
        "n_words": len(ranks),
        "codes": pack([ranks[codes]]),
        "words": pack(word_table),
    }


def _frequency_ranks(counts: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return ranks


def _to_record_batch(chunk: dict) -> pa.RecordBatch:
    long_array_type = pa.list_(pa.int64())
    long_type = pa.int64()
    fields = {
        "chunk": long_type,
        "doc_ids": long_array_type,
        "trains": pa.list_(pa.bool_()),
    }
    fields |= {"lengths": long_array_type, "n_tokens": long_type, "n_words": long_type}
    fields |= {"codes": pa.binary(), "words": pa.binary()}
    return pa.RecordBatch.from_pylist([chunk], pa.schema(fields))


def _build_word_requests(shards: int, chunk: dict) -> LookupRequests:
    hashes, counts = unpack(chunk["words"])
    return LookupRequests([hashes], (hashes >> 32) * shards >> 31, counts)


def _look_up_words(image: bytes, keys: Columns) -> Columns:
    hash_deltas, *value_columns = unpack(image)
    hashes = hash_deltas.cumsum()
    indices = np.searchsorted(hashes, keys[0])
    is_known = np.append(hashes, -1)[indices] == keys[0]
    return [np.append(column, 0)[indices] * is_known for column in value_columns]


def _with_ids(
    chunks: DataFrame, responses: DataFrame, n_chunks: int, shards: int
) -> DataFrame:
    def attach_ids(chunk: dict, words: Columns) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(chunk | {"words": pack(words)})])

    build_requests = partial(_build_word_requests, shards)
    return materialize_and_clean_shuffle(
        receive_responses(
            chunks,
            responses,
            max(n_chunks, 1),
            build_requests,
            attach_ids,
            CHUNK_SCHEMA,
        )
    )
