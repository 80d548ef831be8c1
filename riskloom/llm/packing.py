"""Best-fit vector bin packing of document pieces into training sequences.

Each piece consumes three resources: its tokens, one document slot, and an attention cost equal to
its squared length. The heuristics for choosing a sequence follow Panigrahy et al., "Heuristics for
Vector Bin Packing" (2011).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from riskloom.runtime.workspace import materialize, estimate_task_count

PACKING_HEURISTICS = ("residual_norm", "dot_product")


@dataclass(frozen=True)
class PackingConfig:
    """Per-sequence capacity limits and the heuristic for choosing among sequences a piece fits in.

    ``attention`` limits the sum of squared piece lengths and defaults to the cost of one full
    piece. The three residual capacities after placement are normalized by their limits and scaled
    by ``weights``. ``dot_product`` sums these values and ``residual_norm`` sums their squares. The
    sequence with the lowest total is chosen, with ties going to the oldest.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    rule: str = "residual_norm"
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self):
        if self.rule not in PACKING_HEURISTICS or min(self.capacity) < 1:
            raise ValueError(
                f"capacities must be positive, and the rule one of {PACKING_HEURISTICS}"
            )

    @property
    def capacity(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.capacity[2]))


def pack_pieces(
    pieces: DataFrame,
    config: PackingConfig = PackingConfig(),
    pool_pieces: int = 20_000,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` of at most ``config.longest_piece``.
    A null length counts as zero tokens.

    Full-length pieces form their own sequences and are not shuffled. The rest are hash-partitioned
    into pools of about ``pool_pieces``, each a representative sample of the lengths. One task packs
    each pool longest first, reading only lengths and ids and breaking ties by id. Duplicate rows
    and null ids are packed normally and cause no skew. Empty input produces no sequences. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and all other columns pass through.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Materialize so that the generated row ids stay stable across task retries.
    indexed = materialize(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("number")
        )
    ).withColumn("length", zeroifnull("row.length"))
    is_full = col("length") == config.tokens
    n_partial, max_length = indexed.agg(count_if(~is_full), F.max("length")).first()
    if (max_length or 0) > config.longest_piece:
        raise ValueError(f"a piece of {max_length} tokens fits no sequence of {config}")

    def pack_pool(pool: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in ("doc_id", "piece", "number")]
        pool = pool.sort_by([("length", "descending"), *tie_breakers])
        sequences, offsets = best_fit(pool["length"].to_numpy(), config)
        row_ids = pool["number"]
        return pa.table(
            {
                "number": row_ids,
                "sequence_id": row_ids.take(sequences),
                "offset": offsets,
            }
        )

    n_pools = max(math.ceil(n_partial / pool_pieces), 1)
    pool = pmod(xxhash64("number"), lit(n_pools)).cast("int").alias("pool")
    pooled = indexed.filter(~is_full).select(
        pool, "number", "row.doc_id", "row.piece", "length"
    )
    by_pool = pooled.repartitionById(
        min(n_pools, estimate_task_count(indexed)), "pool"
    ).groupBy("pool")
    assignments = by_pool.applyInArrow(
        pack_pool, "number long, sequence_id long, offset long"
    )
    partial_pieces = (
        indexed.filter(~is_full).join(assignments, "number").drop("number", "length")
    )
    full_pieces = indexed.filter(is_full).select("row", "number", lit(0).cast("long"))
    return partial_pieces.union(full_pieces).select("row.*", "sequence_id", "offset")


def best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces already sorted longest first, and return each one's sequence and offset.

    A sequence is identified by the index of its first piece. It becomes a candidate only once the
    pieces are short enough to fit, which keeps the candidate set small.
    """
    capacity = np.array(config.capacity)
    scale = (np.array(config.weights) / capacity)[:, None]
    power = 2 if config.rule == "residual_norm" else 1
    remaining = np.zeros((3, len(lengths)), np.int64)
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    for piece, length in enumerate(lengths.tolist()):
        if piece == 0 or length != lengths[piece - 1]:
            demand = np.array([[length], [1], [length**2]])
            candidates = np.flatnonzero((remaining[:, :piece] >= demand).all(axis=0))
        if len(candidates):
            residual = (remaining[:, candidates] - demand) * scale
            best = candidates[(residual**power).sum(axis=0).argmin()]
        else:
            best, candidates = piece, np.array([piece])
            remaining[:, best] = capacity
        sequences[piece], offsets[piece] = best, config.tokens - remaining[0, best]
        remaining[:, best] -= demand[:, 0]
        if (remaining[:, best] < demand[:, 0]).any():
            candidates = candidates[candidates != best]
    return sequences, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and ``pieces`` in offset order."""
    part = struct("offset", "length", "doc_id", "piece", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(part)).alias("parts")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    pieces = transform("parts", lambda piece: piece.dropFields("ids"))
    return grouped.select("sequence_id", ids.alias("ids"), pieces.alias("pieces"))
