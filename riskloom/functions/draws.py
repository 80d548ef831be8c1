"""Deterministic random values derived only from a row's key and a seed.

Results are stable across runs, partitionings and task retries. Different seeds give independent
values.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import floor, get, lit, shiftrightunsigned, xxhash64


def uniform(*keys: Column | str, seed: str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def random_int(upper_bound: Column | int, *keys: Column | str, seed: str) -> Column:
    return floor(uniform(*keys, seed=seed) * upper_bound)


def random_choice(choices: Sequence, *keys: Column | str, seed: str) -> Column:
    """Pick one of ``choices`` with equal probability."""
    return get(
        lit(list(choices)), random_int(len(choices), *keys, seed=seed).cast("int")
    )


def held_out(fraction: float, *keys: Column | str) -> Column:
    """Return true for the random ``fraction`` of keys assigned to the test set."""
    return uniform(*keys, seed="test") < fraction


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each value to 64 bits with the SplitMix64 mixing step, for sampling inside a task."""
    mixed = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> shift) * np.uint64(multiplier)
    return mixed ^ mixed >> 31


def hash_to_uniform(values: np.ndarray) -> np.ndarray:
    """Hash each value to a uniformly distributed float in [0, 1)."""
    return (splitmix64(values) >> 16) / 2.0**48
