"""Bloom filter pre-filtering to reduce shuffle size when only a few keys are relevant.

Key hashes are aggregated into a size-bounded Bloom filter, which is broadcast. It has no false negatives, but its
false positive rate grows as it fills, so the candidate rows must still go through an exact join or aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.frames import project, union_by_name, aggregate_by

# Maximum number of 64-bit words to broadcast, regardless of the number of keys.
BLOOM_FILTER_WORDS = 2**20


def hash_expr(columns: Sequence[str]) -> str:
    """Return a SQL expression that hashes the given columns. The hash depends on their data types."""
    return f"xxhash64({', '.join(columns)})"


def split_by_bloom_filter(
    df: DataFrame, key_hash: str, target_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key_hash`` expression may be in ``target_hashes.key_hash`` and all other rows."""
    bloom_filter = aggregate_by(
        target_hashes,
        [f"pmod(key_hash, {BLOOM_FILTER_WORDS}) AS _word"],
        _bits=f"bit_or({_bloom_mask_expr('key_hash')})",
    )
    joined = df.join(
        bloom_filter.hint("broadcast"),
        F.expr(f"pmod({key_hash}, {BLOOM_FILTER_WORDS}) = _word"),
        "left",
    )
    might_contain = f"({_bloom_mask_expr(key_hash)} & ~coalesce(_bits, 0L)) = 0"
    return joined.filter(might_contain).drop(*bloom_filter.columns), joined.filter(
        f"NOT {might_contain}"
    ).drop(*bloom_filter.columns)


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` on its columns (null-safe) and all other rows."""
    key_hash = hash_expr(
        [
            f"CAST({key} AS {df.schema[key].dataType.simpleString()})"
            for key in keys_df.columns
        ]
    )
    return split_by_bloom_filter(df, key_hash, project(keys_df, key_hash=key_hash))


def find_duplicate_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``key_hash`` that occurs more than once. Only hashes are shuffled."""
    return (
        aggregate_by(df, [f"{hash_expr(keys)} AS key_hash"], copies="count(*)")
        .filter("copies > 1")
        .drop("copies")
    )


def find_changed_hashes(
    old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``key_hash`` of each group of rows whose non-nested ``columns`` differ between two table snapshots.

    Only a 128-bit checksum is shuffled per group. Neither snapshot may contain duplicate rows.
    """
    # Spark's hash functions skip nulls, so add null indicators to distinguish the same value in different columns.
    hash_inputs = [expr for column in columns for expr in (f"isnull({column})", column)]
    checksum_exprs = {
        name: hash_expr([f"'{name}'", *hash_inputs]) for name in ("high", "low")
    }
    row_checksums = union_by_name(
        project(snapshot, key_hash=hash_expr(keys), **checksum_exprs)
        for snapshot in (old, new)
    )
    checksum_diffs = aggregate_by(
        row_checksums,
        ["key_hash"],
        **{name: f"bit_xor({name})" for name in checksum_exprs},
    )
    return checksum_diffs.filter("high != 0 OR low != 0").drop(*checksum_exprs)


def _bloom_mask_expr(key_hash: str) -> str:
    """Return a SQL expression for a mask of up to four bits, each indexed by six of the hash's upper bits."""
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in range(40, 64, 6)
    )
    return f"({' | '.join(bits)})"
