"""Column expressions shared by the operators."""

from rankforge.functions.missing import is_missing, null_if_missing, MISSING_MARKERS
from rankforge.functions.hashing import seeded_hash, hash_bucket, hash_uniform

__all__ = ["is_missing", "null_if_missing", "MISSING_MARKERS", "seeded_hash", "hash_bucket", "hash_uniform"]
