"""Find benchmark passages in documents with an Aho-Corasick automaton."""

import math
import string
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    xxhash64,
)

from riskloom.llm.frames import with_outputs
from riskloom.llm.texts import (
    ODD_MULTIPLIER,
    Texts,
    Words,
    as_bytes,
    to_list_array,
    byte_to_char_offsets,
    coverage_mask,
    map_texts,
    offsets,
)
from riskloom.operators.joins import attach
from riskloom.runtime.workspace import materialize

# Words are runs of ASCII letters, digits and non-ASCII characters.
SEPARATORS = bytes(range(0x80)).translate(
    None, (string.ascii_letters + string.digits).encode()
)

# The automaton searches a state's transitions linearly, so a small alphabet is faster.
ALPHABET_SIZE = 64

SPAN_FIELDS = ("first_word", "end_word", "start", "end")
SPANS_SCHEMA = f"array<struct<{', '.join(f'{name}: long' for name in SPAN_FIELDS)}>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_cols: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 16 << 20,
) -> DataFrame:
    """Annotate each document with the spans of its ``text`` that match the benchmark.

    ``benchmark`` must have ``item_id`` and the ``text_cols``, such as question and answer. Matching
    ignores ASCII case, spacing and ASCII punctuation. Every n-gram of ``window`` words in a text
    column is searched for, or the whole text if it is shorter. The added columns are:

    - ``n_words`` and ``n_hit``: the total word count and the number covered by a matched n-gram;
    - ``hits``: the maximal spans of matched words, as word indices and as code-point offsets into
      the original text, zero-based and end-exclusive;
    - ``item_ids``: the distinct ids of the matched items, sorted as strings;
    - ``contaminated``: whether there was any match.

    A single automaton holds all items, so the corpus is scanned once without a shuffle. Building it
    takes about 20 times the text size in worker memory, so a benchmark over ``automaton_bytes`` is
    hash-partitioned into shards of about that size, with one scan per shard and the same result.

    Each input row produces one output row, including duplicates and rows with a null id. Null and
    empty texts have no words, long texts are scanned in full, and an empty benchmark matches
    nothing. Items with a null id still match but are omitted from ``item_ids``. Output columns
    overwrite input columns of the same name. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = explode(array(*text_cols)).alias("text")
    items = benchmark.select(col("item_id").cast("string"), texts).filter(
        "text is not null"
    )
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_shards = max(math.ceil((total_bytes or 0) / automaton_bytes), 1)

    def scan_shard(shard: int) -> Column:
        shard_df = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        # Workers reuse broadcast values across tasks, so the automaton is cached in the value.
        broadcast = docs.sparkSession.sparkContext.broadcast(
            {"items": shard_df.toArrow()}
        )

        def init_task():
            if "scanner" not in broadcast.value:
                broadcast.value["scanner"] = ContaminationScanner(
                    broadcast.value["items"], window
                )
            return broadcast.value["scanner"].scan

        return map_texts(
            "text",
            f"n_words long, hits {SPANS_SCHEMA}, item_ids array<string>",
            init_task,
        )

    df = with_outputs(docs, scan_shard(0))
    if n_shards > 1:
        df = _merge_hits(
            df, [_collect_hits(docs, scan_shard(n)) for n in range(1, n_shards)]
        )
    n_hit = expr("aggregate(hits, 0L, (n, hit) -> n + hit.end_word - hit.first_word)")
    return df.withColumns({"n_hit": n_hit, "contaminated": size("hits") > 0})


class ContaminationScanner:
    """An automaton over all benchmark items, with an n-gram index to verify candidate matches.

    Items and documents are encoded as one symbol per word, so a match position is a word index.
    Each item is added once, as consecutive half-window chunks, rather than once per n-gram: every
    n-gram contains a complete chunk. Items shorter than the window are added whole.
    """

    def __init__(self, items: pa.Table, window: int):
        self.window = window
        self.piece = (window + 1) // 2
        self.item_ids = items["item_id"].combine_chunks()
        words = Words(Texts(as_bytes(items["text"])).lower(), SEPARATORS)
        self.hashes = words.hashes()

        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        symbols = _hashes_to_symbols(self.hashes)
        for item_start, item_end in pairwise(np.unique(words.bounds).tolist()):
            chunk_size = (
                self.piece if item_end - item_start >= window else item_end - item_start
            )
            for start in range(item_start, item_end - chunk_size + 1, chunk_size):
                self.automaton.add_word(symbols[start : start + chunk_size])
        self.automaton.make_automaton()

        sizes = np.minimum(words.counts, window)[words.rows]
        starts = np.flatnonzero(words.remaining() >= sizes)
        keys = self._keys(self.hashes, starts, sizes[starts])
        starts = starts[keys.argsort()]
        self.keys, counts = np.unique(keys, return_counts=True)
        self.owners = to_list_array(words.rows[starts].astype(np.int32), counts)
        self.starts = starts[offsets(counts)[:-1]]
        self.sizes = sizes[self.starts]

    def scan(self, texts: Texts) -> pa.Array:
        words = Words(texts.lower(), SEPARATORS)
        hits = [[] for _ in texts.texts]
        item_ids = [[] for _ in texts.texts]
        starts, ngram_ids = self._occurrences(words)
        bounds = np.searchsorted(starts, words.bounds)
        for row in np.flatnonzero(np.diff(bounds)):
            in_row = slice(*bounds[row : row + 2])
            spans = _merge_intervals(
                starts[in_row], starts[in_row] + self.sizes[ngram_ids[in_row]]
            )
            span_offsets = np.stack([words.starts[spans[0]], words.ends[spans[1] - 1]])
            span_offsets = byte_to_char_offsets(
                texts.texts[row], span_offsets - texts.bounds[row]
            )
            hits[row] = list(
                zip(*(spans - words.bounds[row]).tolist(), *span_offsets.tolist())
            )
            item_rows = (
                self.owners.take(np.unique(ngram_ids[in_row])).flatten().unique()
            )
            item_ids[row] = sorted(
                self.item_ids.take(item_rows).drop_null().unique().to_pylist()
            )
        span_type = pa.struct([(name, pa.int64()) for name in SPAN_FIELDS])
        arrays = [
            pa.array(hits, pa.list_(span_type)),
            pa.array(item_ids, pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(
            [words.counts, *arrays], ["n_words", "hits", "item_ids"]
        )

    def _occurrences(self, words: Words) -> np.ndarray:
        """Return the start word index and n-gram id of each verified match, sorted by start."""
        if not len(self.keys):
            return np.zeros((2, 0), np.int64)
        hashes = words.hashes()
        starts, sizes = self._around_matches(hashes, words.remaining())
        keys = self._keys(hashes, starts, sizes)
        ngram_ids = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        actual = self._words(hashes, starts, sizes)
        expected = self._words(
            self.hashes, self.starts[ngram_ids], self.sizes[ngram_ids]
        )
        verified = np.flatnonzero(
            reduce(np.logical_and, map(np.equal, actual, expected))
        )
        return np.stack([starts, ngram_ids])[:, verified[starts[verified].argsort()]]

    def _around_matches(self, hashes: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Return the start and size of each match and of each n-gram containing a matched chunk."""
        matches = chain.from_iterable(self.automaton.iter(_hashes_to_symbols(hashes)))
        last_indices, sizes = np.fromiter(matches, np.int64).reshape(-1, 2).T
        starts = last_indices + 1 - sizes
        chunk_starts = starts[sizes == self.piece]
        min_starts = np.maximum(chunk_starts + self.piece - self.window, 0)
        ngram_starts = np.flatnonzero(
            coverage_mask(min_starts, chunk_starts + 1, len(hashes))
        )
        spans = np.hstack(
            [[starts, sizes], [ngram_starts, np.full_like(ngram_starts, self.window)]]
        )
        return spans[:, remaining[spans[0]] >= spans[1]]

    def _words(
        self, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator:
        """Yield the word hashes of all spans one position at a time, with 0 past a span's end."""
        for position in range(self.window):
            yield hashes.take(starts + position, mode="clip") * (sizes > position)

    def _keys(
        self, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        word_hashes = self._words(hashes, starts, sizes)
        return reduce(
            lambda acc, word_hash: acc * ODD_MULTIPLIER + word_hash, word_hashes
        )


def _hashes_to_symbols(hashes: np.ndarray) -> str:
    return (hashes % ALPHABET_SIZE + 1).astype(np.uint8).tobytes().decode("ascii")


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent intervals and return their starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return np.stack([starts[np.append(True, gaps)], ends[np.append(gaps, True)]])


def _collect_hits(docs: DataFrame, scan_expr: Column) -> DataFrame:
    df = docs.select(sha2("text", 256).alias("digest"), scan_expr.alias("found"))
    hits_df = df.filter("size(found.hits) > 0").select(
        "digest", "found.hits", "found.item_ids"
    )
    return materialize(hits_df.dropDuplicates(["digest"]))


def _merge_hits(df: DataFrame, shard_hits: list[DataFrame]) -> DataFrame:
    """Merge hits from the remaining benchmark shards into ``df``, joining on the text digest."""
    agg_exprs = [
        flatten(collect_list(name)).alias(name) for name in ("hits", "item_ids")
    ]
    hits_df = reduce(DataFrame.union, shard_hits).groupBy("digest").agg(*agg_exprs)
    keyed_df = df.select(struct("*").alias("row"), sha2("text", 256).alias("digest"))
    joined_df = attach(keyed_df, hits_df, "digest").selectExpr(
        "row",
        "concat(row.hits, coalesce(hits, array())) as hits",
        "sort_array(array_union(row.item_ids, coalesce(item_ids, array()))) as item_ids",
    )
    bounds_df = joined_df.selectExpr(
        "*",
        "sort_array(transform(hits, hit -> struct(hit.first_word, hit.start))) as opens",
        "sort_array(transform(hits, hit -> struct(hit.end_word, hit.end))) as closes",
    )
    merged_hits = expr("""zip_with(
            filter(opens, (o, i) -> i = 0 or o.first_word > closes[i - 1].end_word),
            filter(closes, (c, i) -> i = size(opens) - 1 or opens[i + 1].first_word > c.end_word),
            (o, c) -> struct(o.first_word, c.end_word, o.start, c.end))""")
    row = (
        col("row").withField("hits", merged_hits).withField("item_ids", col("item_ids"))
    )
    return bounds_df.select(row.alias("row")).select("row.*")
