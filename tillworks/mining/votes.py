"""Top-N item scoring per customer, using a blocked sparse matrix multiplication that is reduced within each task.

There is one partial score per customer, purchased item and neighbour, which is far too many to shuffle. Instead,
histories are partitioned by customer and neighbours by candidate item, and each pair of blocks is processed in one
task. All partial scores for a customer and candidate are then summed in the same task, which emits only its top N.
"""

import io
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.sources.scratch import materialize

# Rows per block. These sizes bound the memory usage of a task.
HISTORY_BLOCK = 2**20
NEIGHBOUR_BLOCK = 2**22

# History blocks may shrink to this size to keep all cores busy.
_MIN_HISTORY_BLOCK_SIZE = 2**14

Batches = Iterator[pa.RecordBatch]


def score_top_items(history: DataFrame, neighbours: DataFrame, count: int) -> DataFrame:
    """Return ``customer_key``, ``rank`` and ``vote`` for at least each customer's top ``count`` unpurchased items.

    ``history`` has ``customer_key``, ``rank`` and ``strength``; ``neighbours`` has ``rank``, ``partner_rank`` and
    ``weight``. ``vote`` is the total score: the sum of strength times weight, both positive. Each product is scaled
    by 1e9 and rounded up to an integer so that the total doesn't depend on summation order. Ties go to the smaller
    rank. Both inputs are read twice.
    """

    # Nested functions are pickled by value, so they run on executors that don't have this library installed.
    def encode_history(rows: pa.Table) -> list[np.ndarray]:
        keys = rows["customer_key"].combine_chunks().dictionary_encode()
        customer_indices, (_, key_offsets, key_bytes) = (
            keys.indices.to_numpy(),
            keys.dictionary.buffers(),
        )
        sort_order = np.argsort(customer_indices, kind="stable")
        return [
            np.frombuffer(key_offsets, np.int32),
            np.frombuffer(key_bytes, np.uint8),
            np.append(0, np.bincount(customer_indices).cumsum()),
            *np.unique(rows["rank"].to_numpy()[sort_order], return_inverse=True),
            rows["strength"].to_numpy()[sort_order],
        ]

    def encode_neighbours(rows: pa.Table) -> list[np.ndarray]:
        rows = rows.sort_by("rank")
        partners, partner_indices = np.unique(
            rows["partner_rank"].to_numpy(), return_inverse=True
        )
        source_items, lengths = np.unique(rows["rank"].to_numpy(), return_counts=True)
        return [
            source_items,
            np.append(0, lengths.cumsum()),
            partners,
            partner_indices.astype(np.int32),
            rows["weight"].to_numpy(),
        ]

    def score_block_pair(
        history_block: bytes, neighbour_block: bytes
    ) -> pa.RecordBatch:
        key_offsets, key_bytes, customer_offsets, items, item_indices, strengths = (
            np.load(io.BytesIO(history_block)).values()
        )
        source_items, neighbour_offsets, partners, partner_indices, weights = np.load(
            io.BytesIO(neighbour_block)
        ).values()
        starts, stops = (
            neighbour_offsets[np.searchsorted(source_items, items, side)][item_indices]
            for side in ("left", "right")
        )
        # Purchased items that aren't candidates in this block all map to one sentinel index.
        purchased_indices = np.where(
            np.isin(items, partners), np.searchsorted(partners, items), len(partners)
        )[item_indices]
        totals, last_position = np.zeros((2, len(partners) + 1), np.int64)
        top_items, top_scores = [], []
        for customer_slice in map(
            slice, customer_offsets[:-1].tolist(), customer_offsets[1:].tolist()
        ):
            lengths = stops[customer_slice] - starts[customer_slice]
            ends = lengths.cumsum()
            positions = np.arange(ends[-1])
            entry_indices = positions + (stops[customer_slice] - ends).repeat(lengths)
            targets = partner_indices[entry_indices].astype(np.intp)
            np.add.at(
                totals,
                targets,
                np.ceil(
                    strengths[customer_slice].repeat(lengths)
                    * weights[entry_indices]
                    * 1e9
                ).astype(np.int64),
            )
            last_position[targets] = positions
            last_position[purchased_indices[customer_slice]] = -1
            candidates = targets[last_position[targets] == positions]
            scores = totals[candidates]
            totals[targets] = 0
            if len(scores) > count:
                top_mask = scores >= np.partition(scores, -count)[-count]
                candidates = candidates[top_mask]
                scores = scores[top_mask]
            top_indices = np.lexsort((candidates, -scores))[:count]
            top_items.append(candidates[top_indices])
            top_scores.append(scores[top_indices])
        keys = pa.StringArray.from_buffers(
            len(top_items), pa.py_buffer(key_offsets), pa.py_buffer(key_bytes)
        )
        customer_keys = keys.take(
            np.arange(len(top_items)).repeat(list(map(len, top_items)))
        )
        columns = [
            customer_keys,
            partners[np.concatenate(top_items)],
            np.concatenate(top_scores),
        ]
        return pa.record_batch(columns, ["customer_key", "rank", "vote"])

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            for history_block, neighbour_block in zip(
                batch["histories"], batch["model"], strict=True
            ):
                yield score_block_pair(history_block.as_py(), neighbour_block.as_py())

    num_history_rows = history.count()
    parallelism = history.sparkSession.sparkContext.defaultParallelism
    num_history_blocks = max(
        ceil(num_history_rows / HISTORY_BLOCK),
        min(num_history_rows // _MIN_HISTORY_BLOCK_SIZE, parallelism),
        1,
    )
    num_neighbour_blocks = max(ceil(neighbours.count() / NEIGHBOUR_BLOCK), 1)
    history_blocks = _pack_partitions(
        history.repartition(num_history_blocks, "customer_key"),
        encode_history,
        "histories",
    )
    neighbour_blocks = _pack_partitions(
        neighbours.repartition(num_neighbour_blocks, "partner_rank"),
        encode_neighbours,
        "model",
    )
    block_pairs = neighbour_blocks.crossJoin(
        history_blocks.hint("shuffle_replicate_nl")
    )
    return block_pairs.mapInArrow(
        score_batches, "customer_key STRING, rank BIGINT, vote BIGINT"
    )


def _pack_partitions(
    rows: DataFrame, encode: Callable[[pa.Table], list[np.ndarray]], name: str
) -> DataFrame:
    """Materialize one row per non-empty partition, with the arrays from ``encode`` serialized in column ``name``."""

    def serialize_partition(batches: Batches) -> Batches:
        if non_empty_batches := [batch for batch in batches if batch.num_rows]:
            buffer = io.BytesIO()
            np.savez(buffer, *encode(pa.Table.from_batches(non_empty_batches)))
            yield pa.record_batch([pa.array([buffer.getvalue()], pa.binary())], [name])

    return materialize(rows.mapInArrow(serialize_partition, f"{name} BINARY"))
