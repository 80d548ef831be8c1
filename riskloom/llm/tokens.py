"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
import string
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from riskloom.llm.texts import Texts, to_list_array, distinct_slices, map_texts, offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 40

# Possible first bytes of a whitespace character in UTF-8.
WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
LETTERS = list(string.ascii_letters.encode())


def tokenize_into_pieces(
    docs: DataFrame,
    max_tokens: int = 2048,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Return one row per document piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    Each text is tokenized in full and ``eos_id`` is appended, so a null or empty text yields only
    that id. Only documents over ``max_tokens`` are split; the first piece holds the remainder and
    all others are full. ``start`` is the piece's token offset in the document, and ``ids`` holds
    its token ids as little-endian uint32. Rows with a duplicate or null ``doc_id`` are processed
    normally, other columns are dropped, and empty input produces no rows.

    ``tokenizer_file`` is read on the driver and broadcast. It defaults to the byte-level BPE in
    the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    state_bc = docs.sparkSession.sparkContext.broadcast(
        {"text": path.read_text(encoding="utf-8")}
    )

    def make_mapper():
        encoder = state_bc.value.setdefault(
            "encoder", CachingEncoder(state_bc.value["text"])
        )
        return lambda texts: _split_token_ids(
            *encoder.encode(texts), max_tokens, eos_id
        )

    schema = "array<struct<piece: int, start: long, length: long, ids: binary>>"
    tokenized = docs.select(
        "doc_id", map_texts("text", schema, make_mapper).alias("pieces")
    )
    return tokenized.select("doc_id", inline("pieces"))


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of each distinct word.

    A byte-level BPE never merges preceding text with the last whitespace before a visible
    character, nor a letter with following punctuation. Words can therefore be encoded separately
    and their ids concatenated. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.known: dict[bytes, bytes] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        raw = b"".join(texts.texts)
        bounds = offsets([len(text) for text in texts.texts])
        is_boundary = np.zeros(len(raw) + 1, bool)
        is_boundary[bounds] = True
        if _preserves_word_boundaries(self.tokenizer):
            data = np.frombuffer(raw, np.uint8)
            spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
            # Skip the last byte of each text, since the next byte belongs to another text.
            spaces = spaces[~is_boundary[spaces + 1]]
            added_tokens = self.tokenizer.get_added_tokens_decoder().values()
            unsafe_bytes = WHITESPACE_LEAD_BYTES + [
                t.content.encode()[0] for t in added_tokens
            ]
            is_boundary[spaces[~np.isin(data[spaces + 1], unsafe_bytes)]] = True
            before_punct = np.flatnonzero(
                (data[1:] == ord(".")) | (data[1:] == ord(","))
            )
            is_boundary[before_punct[np.isin(data[before_punct], LETTERS)] + 1] = True
        word_bounds = np.flatnonzero(is_boundary)
        distinct, codes = distinct_slices(raw, word_bounds)
        encoded = self._encode_words(distinct)
        sizes = np.fromiter(map(len, encoded), np.int64) // ID_TYPE.itemsize
        ids_per_word = to_list_array(np.frombuffer(b"".join(encoded), np.uint32), sizes)
        ids = ids_per_word.take(codes).flatten().to_numpy()
        return ids, offsets(sizes[codes])[np.searchsorted(word_bounds, bounds)]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        encoded = list(map(self.known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        decoded_words = [words[i].decode(errors="replace") for i in cache_misses]
        results = self.tokenizer.encode_batch_fast(
            decoded_words, add_special_tokens=False
        )
        for i, result in zip(cache_misses, results):
            encoded[i] = array("I", result.ids).tobytes()
            if len(words[i]) <= MAX_CACHED_WORD_LENGTH:
                self.known[words[i]] = encoded[i]
        return encoded


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    pre_tokenizer = json.loads(tokenizer.pre_tokenizer.__getstate__())
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        pre_tokenizer["type"] == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            set(t.content) & set(" \n.,") or t.lstrip or t.rstrip for t in added_tokens
        )
    )


def _split_token_ids(
    ids: np.ndarray, bounds: np.ndarray, max_tokens: int, eos_id: int
) -> pa.Array:
    ids = np.insert(ids, bounds[1:], eos_id).astype(ID_TYPE)
    doc_lengths = np.diff(bounds) + 1
    n_pieces = -(-doc_lengths // max_tokens)
    piece_idx = np.arange(n_pieces.sum()) - np.repeat(offsets(n_pieces)[:-1], n_pieces)
    ends = (
        np.repeat(doc_lengths - (n_pieces - 1) * max_tokens, n_pieces)
        + piece_idx * max_tokens
    )
    lengths = np.minimum(ends, max_tokens)
    buffers = [
        None,
        pa.py_buffer(offsets(lengths) * ID_TYPE.itemsize),
        pa.py_buffer(ids),
    ]
    packed = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
    columns = [piece_idx.astype(np.int32), ends - lengths, lengths, packed]
    pieces = pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids"])
    return to_list_array(pieces, n_pieces)
