"""Deterministic pseudo-random values generated by hashing a row's key.

A value depends only on the salt, the seed and the key, so it is stable under any partitioning and across
task retries.
"""

from volute.functions.sql import text


def seeded_hash(salt: str, seed: int, *keys: str) -> str:
    """Hash the keys to a uniform 64-bit integer. Distinct values of a single ``bigint`` key never collide."""
    return f"xxhash64({text(salt)}, {int(seed)}L, {', '.join(keys)})"


def to_unit_interval(hash_value: str) -> str:
    """Map a hash to [0, 1), preserving order."""
    return f"(shiftright({hash_value}, 11) / {2**53}D + 0.5D)"
