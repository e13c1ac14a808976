"""Compact binary encoding of string IDs to reduce shuffle size.

The shuffle codec only compresses repeated sequences, so a random hex ID takes twice the space of its raw bytes.
Hex IDs are therefore decoded to bytes. Other strings are cast to binary unchanged, and a prefix byte identifies the
encoding. Packing is lossless and preserves equality, but not sort order.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tillworks.operators.frames import with_columns

_PACK_ID_SQL = (
    r"IF({0} RLIKE r'\A[0-9a-f]++\z' AND octet_length({0}) % 2 = 0, "
    "concat(X'01', unhex({0})), concat(X'00', binary({0})))"
)
_UNPACK_ID_SQL = "IF(substring({0}, 1, 1) = X'01', lower(hex(substring({0}, 2))), string(substring({0}, 2)))"


def pack_ids(df: DataFrame, id_columns: Collection[str]) -> DataFrame:
    """Encode the given string ID columns as binary, skipping any that are not in ``df``."""
    return with_columns(
        df,
        **{name: _PACK_ID_SQL.format(name) for name in df.columns if name in id_columns}
    )


def unpack_ids(df: DataFrame, id_columns: Collection[str]) -> DataFrame:
    """Decode columns encoded by :func:`pack_ids` back to strings."""
    return with_columns(
        df,
        **{
            name: _UNPACK_ID_SQL.format(name)
            for name in df.columns
            if name in id_columns
        }
    )
