"""Near-duplicate detection using SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints are deduplicated first, so any number of exact copies becomes one row. The distinct fingerprints are
partitioned into bounded-size cells such that every near-duplicate pair shares a cell. Each cell is searched with a
:class:`GrayIndex` and emits one edge per linked fingerprint rather than all pairs, which preserves connectivity.
"""

from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from tillworks.llm.columns import wrap_row, column, unwrap_row, row_hash
from tillworks.llm.gray_index import GrayIndex
from tillworks.llm.tasks import as_bytes, apply_text_udf, ship_package
from tillworks.llm.words import split_on_whitespace
from tillworks.operators.components import connected_components
from tillworks.operators.frames import (
    with_columns,
    project,
    repartition_for_explode,
    union_by_name,
    aggregate_by,
)
from tillworks.operators.joins import lookup
from tillworks.sources.folders import TemporaryFolder
from tillworks.sources.scratch import materialize, create_scratch_folder

HASH_SEED = 42

# Shingles per batch, small enough for the per-bit counts to fit in 16 bits.
_SHINGLE_BATCH = 2**15


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and ``component_id`` is
    the minimum id in the connected component. Null, empty and blank texts have fingerprint 0 and are linked as usual.
    Duplicate rows are preserved. ``component_id`` is null only if all ids in the group are. Other columns are not read.
    """
    members_df = _assign_components(docs, "doc_id", shingle_words, max_distance)
    component_ids_df = aggregate_by(
        members_df, ["component"], component_id="min(member)"
    )
    return project(
        lookup(members_df, component_ids_df, ["component"]),
        "member AS doc_id",
        "fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by row hash.
    """
    hashed_df = wrap_row(
        docs, doc_id="doc_id", text="text", content=row_hash(*map(column, docs.columns))
    )
    keyed_df = with_columns(
        hashed_df, member="struct(isnull(doc_id) AS unnamed, doc_id, content)"
    )
    members_df = _assign_components(keyed_df, "member", shingle_words, max_distance)
    counts_df = aggregate_by(members_df, ["component", "member"], copies="count(*)")
    canonical_df = materialize(
        aggregate_by(
            counts_df, ["component"], first="min(struct(member, copies))"
        ).select("first.*")
    )

    records_df = keyed_df.select("row", "member")
    deduplicated_df = records_df.join(
        canonical_df.filter("copies = 1"), "member", "left_semi"
    )
    duplicate_keys_df = canonical_df.filter("copies > 1")
    if not duplicate_keys_df.isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            records_df.join(duplicate_keys_df, "member", "left_semi").dropDuplicates(
                ["member"]
            )
        )
    return unwrap_row(deduplicated_df)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's signed 64-bit SimHash. A bit is set if it is set in the XXH64 of more than half the shingles.

    Every occurrence of a shingle counts. A text with fewer than ``shingle_words`` words is treated as one shingle.
    """
    words = split_on_whitespace(text)
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, cell_size: int = 16384
) -> DataFrame:
    """Return ``fingerprint`` and ``component`` for each distinct fingerprint within ``max_distance`` of another.

    ``cell_size`` caps the number of fingerprints per index. It affects performance but not the result.
    """
    if not 0 <= max_distance < 64 or cell_size < 2**max_distance:
        raise ValueError(
            "the distance must be between 0 and 63, and a cell must hold 2 ** distance fingerprints"
        )
    ship_package(fingerprints_df.sparkSession)
    with create_scratch_folder(fingerprints_df.sparkSession) as folder:
        distinct_df = materialize(
            fingerprints_df.select("fingerprint").distinct(), folder
        )
        grouped_cells = repartition_for_explode(
            _partition_into_cells(distinct_df, max_distance, cell_size, folder), "cell"
        ).groupBy("cell")
        edges_df = grouped_cells.applyInArrow(
            lambda cell: _spanning_edges(cell, max_distance),
            "fingerprint BIGINT, root BIGINT",
        )
        components_df = connected_components(
            materialize(edges_df, folder), "fingerprint", "root"
        )
    return project(components_df, "node AS fingerprint", "component")


def _assign_components(
    docs: DataFrame, member_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``member``, ``fingerprint`` and ``component`` for every row."""
    fingerprint_expr = apply_text_udf(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "BIGINT",
    )
    members_df = materialize(
        docs.select(
            column(member_col).alias("member"), fingerprint_expr.alias("fingerprint")
        )
    )
    linked_df = members_df.join(
        link_fingerprints(members_df, max_distance), "fingerprint", "left"
    )
    return with_columns(linked_df, component="coalesce(component, fingerprint)")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[int]:
    return [fingerprint(text, shingle_words) for text in as_bytes(texts)]


def _partition_into_cells(
    distinct_df: DataFrame, max_distance: int, cell_size: int, folder: TemporaryFolder
) -> DataFrame:
    """Return ``cell`` and ``fingerprint`` rows such that any two fingerprints within ``max_distance`` share a cell.

    A cell covers the pairs in it that differ only in its ``free`` bits. To split a cell, those bits are divided into
    ``max_distance + 1`` bands. A near-duplicate pair matches on at least one band, so each fingerprint is replicated
    per band and partitioned by a hash of that band and the previously fixed bits. Starting from a single cell,
    oversized cells are split repeatedly, as is needed for a large corpus or a large near-duplicate group.
    """
    num_bands = max_distance + 1
    num_partitions = int(
        distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    agg_exprs = {
        "members": "count(*)",
        "varying": "bit_or(free) & (bit_or(fingerprint) ^ bit_and(fingerprint))",
    }
    split_exprs = {
        # Smaller indexes are cheaper to search, so target one eighth of the maximum cell size.
        "fan_out": f"greatest(ceil(8 * members / {cell_size}), {num_partitions})",
        "narrower": f"""array_distinct(transform(sequence(0, {max_distance}), part -> aggregate(
            filter(filter(sequence(0, 63), bit -> getbit(varying, bit) = 1), (bit, place) -> place % {num_bands} != part),
            0L,
            (mask, bit) -> mask | shiftleft(1L, bit))))""",
    }
    members_df = with_columns(distinct_df, cell="0L", free="-1L")
    finalized_dfs = []
    for depth in count():
        cell_stats_df = aggregate_by(members_df, ["cell"], **agg_exprs).filter(
            f"members > {cell_size if depth else 1}"
        )
        oversized_df = materialize(
            project(cell_stats_df, "cell", **split_exprs), folder
        )
        if oversized_df.isEmpty():
            return union_by_name([*finalized_dfs, members_df]).select(
                "cell", "fingerprint"
            )
        if depth:
            finalized_dfs.append(members_df.join(oversized_df, "cell", "left_anti"))
        replicated_df = with_columns(
            members_df.join(oversized_df, "cell"), free="explode(narrower)"
        )
        cell_sql = (
            "xxhash64(cell, free, pmod(xxhash64(cell, fingerprint & ~free), fan_out))"
        )
        members_df = materialize(
            project(replicated_df, "fingerprint", "free", cell=cell_sql), folder
        )


def _spanning_edges(cell: pa.Table, max_distance: int) -> pa.Table:
    index = GrayIndex(cell["fingerprint"].to_numpy().view(np.uint64))
    fingerprints = index.fingerprints.view(np.int64)
    roots = index.roots(max_distance).view(np.int64)
    return pa.table({"fingerprint": fingerprints, "root": roots}).filter(
        fingerprints != roots
    )
