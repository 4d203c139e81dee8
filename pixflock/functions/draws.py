"""Deterministic random numbers derived from a row id and a salt, stable across task retries and repartitioning."""

from __future__ import annotations

import hashlib

import numpy as np


def uniform(ids: np.ndarray, *salt: object) -> np.ndarray:
    """Return a uniform sample from the open interval (0, 1) for each 64-bit id."""
    digest = hashlib.blake2b("/".join(map(str, salt)).encode(), digest_size=8).digest()
    # The SplitMix64 generator (Steele, Lea and Flood 2014), with the id as its counter.
    state = ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(
        int.from_bytes(digest, "little")
    )
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    state ^= state >> np.uint64(31)
    return ((state >> np.uint64(12)) + 0.5) / 2.0**52


def sample_exponential(ids: np.ndarray, *salt: object) -> np.ndarray:
    """Return a sample from the exponential distribution with mean 1 for each id."""
    return -np.log(uniform(ids, *salt))
