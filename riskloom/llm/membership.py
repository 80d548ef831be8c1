"""Bloom filter for identifying rows with no join match before they are shuffled."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, expr, lit, pmod, xxhash64

from riskloom.runtime.blocks import to_numpy

# Each key sets four bits in one 64-bit word. Four keys per word gives a 0.5% false positive rate.
BITS_PER_KEY = KEYS_PER_WORD = 4
MAX_FILTER_WORDS = 1 << 23


def bloom_might_contain(
    keys: DataFrame, key_col: str, max_words: int = MAX_FILTER_WORDS
) -> Column:
    """Return a predicate matching all rows whose key is in ``keys``, plus a few false positives.

    The filter is broadcast and capped at ``max_words`` 64-bit words (64 MB by default). The false
    positive rate rises once the keys exceed that capacity, so always follow with an exact join.
    ``key_col`` must have the same type on both sides. The predicate is never null.
    """
    n_words = min(keys.count() // KEYS_PER_WORD + 1, max_words)
    word_index = pmod(xxhash64(key_col), lit(n_words))
    bits = [
        expr(f"shiftleft(1L, int(xxhash64({key_col}, {n}) & 63))")
        for n in range(BITS_PER_KEY)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    indices, values = map(
        to_numpy, keys.groupBy(word_index).agg(bit_or(mask)).toArrow().columns
    )
    words = np.zeros(n_words, np.int64)
    words[indices] = values
    broadcast_words = keys.sparkSession.sparkContext.broadcast(words)

    @arrow_udf("long")
    def get_filter_words(word_indices: pa.Array) -> pa.Array:
        return pa.array(broadcast_words.value[to_numpy(word_indices)])

    return get_filter_words(word_index).bitwiseAND(mask) == mask
