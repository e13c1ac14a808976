"""Detect benchmark contamination in a corpus using a prefix-filtered set similarity join.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). A benchmark window is a set of
word shingles, each with its offset. A document span that contains ``needed`` of a window's ``n`` shingles must contain
at least one of any ``n - needed + 1`` of them, so only that many, the rarest in the corpus, are joined. Each candidate
match determines the window's alignment. If the window fits within the document, the words are then compared exactly.

The corpus is scanned twice, once to count and once to probe, and only a few context words per probe are shuffled. The
search broadcasts only size-bounded Bloom filters, so there is no limit on the size of the benchmark.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tillworks.llm.bloom import BloomFilter
from tillworks.llm.columns import TEXT_KEY, wrap_row, let, unwrap_row
from tillworks.llm.tasks import as_bytes, map_slices
from tillworks.llm.words import plain_words
from tillworks.operators.frames import with_columns, project, aggregate_by
from tillworks.operators.joins import BROADCAST_LIMIT_BYTES, lookup
from tillworks.sources.scratch import materialize

# Maximum number of rows in an output batch that contains text.
_BATCH_ROWS = 10_000

# Estimated size of one text key in a broadcast hash table.
_BYTES_PER_KEY = 128


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item. Case and ASCII punctuation are always ignored.

    Attributes:
        window_words: the sliding window size in words. A shorter item forms a single window.
        shingle_words: the shingle size in words, capped at the window size.
        min_containment: the fraction of a window's shingles that a span of equal length must contain at the same
            offsets. 1 requires an exact match; lower values also match passages with substituted words.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_containment: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "windows and shingles need a word, and the containment must be above 0 and at most 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Report the overlap between each row of ``docs`` and the benchmark items (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``spans`` (the merged ranges of matched words, as ``start`` and exclusive ``end``),
    ``n_hit`` (the number of matched words), ``item_ids`` (distinct and sorted) and ``contaminated``.

    Null text is treated as empty, and an item with no words produces no windows. Duplicate items count once. An item
    with a null id still matches but is omitted from ``item_ids``. Each row is evaluated on its own text, even if its id
    is null or duplicated. If the benchmark is empty, all rows are clean. Other columns are ignored.
    """
    word_counts, matches = _find_matches(docs, benchmark, config)
    return project(
        word_counts.join(matches, "text_key", "left"),
        "doc_id",
        "n_words",
        spans="coalesce(spans, array())",
        n_hit="coalesce(aggregate(spans, 0L, (words, span) -> words + span.end - span.start), 0)",
        item_ids="coalesce(item_ids, array())",
        contaminated="spans IS NOT NULL",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns.

    The contaminated text keys are broadcast if they fit the broadcast limit. Otherwise the rows are shuffled once.
    """
    _, matches = _find_matches(docs, benchmark, config)
    contaminated_keys = materialize(matches.select("text_key"))
    if contaminated_keys.count() * _BYTES_PER_KEY <= BROADCAST_LIMIT_BYTES:
        contaminated_keys = contaminated_keys.hint("broadcast")
    return unwrap_row(
        wrap_row(docs, text_key=TEXT_KEY).join(
            contaminated_keys, "text_key", "left_anti"
        )
    )


class _TokenizedBatch:
    """A batch of texts stored as a flat word list, where text ``n`` is ``words[bounds[n]:bounds[n + 1]]``."""

    def __init__(self, texts: pa.Array):
        words_per_text = [plain_words(text) for text in as_bytes(texts)]
        self.words = list(chain.from_iterable(words_per_text))
        self.bounds = np.cumsum([0, *map(len, words_per_text)])
        self._hashes = np.fromiter(
            map(xxh3_64_intdigest, self.words), np.uint64, len(self.words)
        )

    def shingles(self, shingle_size: int) -> np.ndarray:
        """Hash the ``shingle_size`` words starting at each position."""
        shingles = self._hashes
        for offset in range(1, shingle_size):
            shingles = ((shingles << 7) | (shingles >> 57))[:-1] + self._hashes[offset:]
        return shingles

    def passing(
        self, bloom_filter: BloomFilter, shingle_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position and signed hash of each shingle that passes the Bloom filter.

        Shingles that cross a text boundary are excluded.
        """
        shingles = self.shingles(shingle_size)
        positions = bloom_filter.passing(shingles)
        text_indices = np.searchsorted(self.bounds, positions, "right") - 1
        in_bounds = positions + shingle_size <= self.bounds[text_indices + 1]
        return (
            text_indices[in_bounds],
            positions[in_bounds],
            shingles[positions[in_bounds]].view(np.int64),
        )

    def joined(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return pa.array(
            [b" ".join(self.words[start:end]) for start, end in zip(starts, ends)],
            pa.string(),
        )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the word count of every row, and the spans and item ids of every distinct text with a match."""
    item_windows = materialize(_build_item_windows(benchmark, config))
    windows = item_windows.drop("item_id").distinct()
    tokens = materialize(
        windows.selectExpr(
            "* EXCEPT (shingles)", "posexplode(shingles) AS (offset, shingle)"
        )
    )
    max_window_sizes = dict(
        map(
            tuple,
            aggregate_by(
                tokens, ["shingle_words"], words="max(window_words)"
            ).collect(),
        )
    )

    prefixes = materialize(
        _select_prefix_tokens(
            tokens,
            _count_corpus_shingles(docs, tokens, max_window_sizes),
            config.min_containment,
        )
    )
    probe_output = materialize(_probe_documents(docs, prefixes, max_window_sizes))
    probes = probe_output.filter("shingle IS NOT NULL").drop("doc_id").distinct()
    matches = aggregate_by(
        _verify_candidates(lookup(probes, prefixes, ["shingle"], "inner")),
        ["text_key"],
        starts="sort_array(collect_list(start))",
        ends="sort_array(collect_list(start + window_words))",
        window_keys="collect_set(window_key)",
    )
    word_counts = probe_output.filter("shingle IS NULL").select(
        "doc_id", "text_key", "n_words"
    )
    return word_counts, _merge_match_spans(materialize(matches), item_windows)


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per item and window, with the window's text and shingle hashes."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokenized = _TokenizedBatch(batch["text"])
            word_counts = np.diff(tokenized.bounds)
            item_indices = np.repeat(np.arange(len(batch)), word_counts)
            window_sizes = np.minimum(word_counts, config.window_words)[item_indices]
            in_bounds = (
                np.arange(len(item_indices)) + window_sizes
                <= tokenized.bounds[item_indices + 1]
            )
            for window_size in np.unique(window_sizes).tolist():
                shingle_size = min(window_size, config.shingle_words)
                shingles = tokenized.shingles(shingle_size).view(np.int64)
                for (starts,) in _iter_batches(
                    np.flatnonzero(in_bounds & (window_sizes == window_size))
                ):
                    hashes = pa.array(
                        [
                            shingles[start : start + window_size - shingle_size + 1]
                            for start in starts
                        ]
                    )
                    columns = [
                        batch["item_id"].take(item_indices[starts]),
                        tokenized.joined(starts, starts + window_size),
                        hashes,
                    ]
                    yield pa.record_batch(columns, ["item_id", "text", "shingles"])

    items = benchmark.select("item_id", "text")
    windows = map_slices(
        items,
        extract_windows,
        f"item_id {items.dtypes[0][1]}, text STRING, shingles ARRAY<BIGINT>",
    )
    keyed_windows = with_columns(
        windows, window_key=TEXT_KEY, window_words="size(split(text, ' '))"
    )
    return with_columns(
        keyed_windows, shingle_words="window_words - size(shingles) + 1"
    ).withColumnRenamed("text", "passage")


def _count_corpus_shingles(
    docs: DataFrame, tokens: DataFrame, max_window_sizes: Mapping[int, int]
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across the corpus."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(tokens, "shingle")
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokenized = _TokenizedBatch(batch["text"])
            for shingle_size in max_window_sizes:
                *_, shingles = tokenized.passing(broadcast_filter.value, shingle_size)
                yield pa.record_batch(
                    list(np.unique(shingles, return_counts=True)), ["shingle", "uses"]
                )

    partial_counts = map_slices(
        docs.select("text"), count_shingles, "shingle BIGINT, uses BIGINT"
    )
    return aggregate_by(partial_counts, ["shingle"], uses="sum(uses)")


def _select_prefix_tokens(
    tokens: DataFrame, corpus_counts: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's prefix: just enough of its most selective shingles that any match must contain one."""
    shingle_counts = aggregate_by(tokens, ["shingle"], windows="count(*)").join(
        corpus_counts, "shingle", "left"
    )
    costs = project(
        shingle_counts, "shingle", candidates="double(windows) * coalesce(uses, 0)"
    )
    ranked = with_columns(
        lookup(tokens, costs, ["shingle"]),
        rarity="row_number() OVER (PARTITION BY window_key ORDER BY candidates, shingle, offset)",
        shingles="window_words - shingle_words + 1",
    )
    with_threshold = with_columns(
        ranked, needed=f"int(ceil(shingles * {min_containment:.9f}))"
    )
    return with_threshold.filter("rarity <= shingles - needed + 1").drop(
        "candidates", "rarity"
    )


def _probe_documents(
    docs: DataFrame, prefixes: DataFrame, max_window_sizes: Mapping[int, int]
) -> DataFrame:
    """Emit one null-shingle row per document, plus one row with context words per prefix Bloom filter hit."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(prefixes, "shingle")
    )
    column_names = (
        "doc_id text_key n_words shingle position context_start context".split()
    )

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokenized = _TokenizedBatch(batch["text"])
            doc_cols = [
                batch["doc_id"],
                batch["text_key"],
                pa.array(np.diff(tokenized.bounds)),
            ]
            null_cols = [
                pa.nulls(len(batch), data_type)
                for data_type in (pa.int64(), pa.int64(), pa.int64(), pa.string())
            ]
            yield pa.record_batch([*doc_cols, *null_cols], column_names)
            for shingle_size, window_size in max_window_sizes.items():
                for text_indices, positions, shingles in _iter_batches(
                    *tokenized.passing(broadcast_filter.value, shingle_size)
                ):
                    text_starts = tokenized.bounds[text_indices]
                    context_starts = np.maximum(
                        positions + shingle_size - window_size, text_starts
                    )
                    context = tokenized.joined(
                        context_starts,
                        np.minimum(
                            positions + window_size, tokenized.bounds[text_indices + 1]
                        ),
                    )
                    hit_cols = [
                        shingles,
                        positions - text_starts,
                        context_starts - text_starts,
                        context,
                    ]
                    yield pa.record_batch(
                        [*(col.take(text_indices) for col in doc_cols), *hit_cols],
                        column_names,
                    )

    keyed_docs = project(docs, "doc_id", "text", text_key=TEXT_KEY)
    column_types = [
        keyed_docs.dtypes[0][1],
        "BINARY",
        "BIGINT",
        "BIGINT",
        "BIGINT",
        "BIGINT",
        "STRING",
    ]
    return map_slices(
        keyed_docs,
        probe_batches,
        ", ".join(
            f"{name} {data_type}" for name, data_type in zip(column_names, column_types)
        ),
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the candidates whose aligned span meets the containment threshold, adding the span's ``start``."""
    aligned = with_columns(
        candidates.filter("n_words >= window_words"), start="position - offset"
    )
    span_sql = (
        "slice(split(context, ' '), int(start - context_start) + 1, window_words)"
    )
    word_matches_sql = (
        f"zip_with({span_sql}, split(passage, ' '), (found, wanted) -> found = wanted)"
    )
    shingle_predicate_sql = (
        "first -> NOT array_contains(slice(agrees, first, shingle_words), false)"
    )
    match_count_sql = let(
        "agrees",
        word_matches_sql,
        f"size(filter(sequence(1, shingles), {shingle_predicate_sql}))",
    )
    return aligned.filter(
        f"IF(start BETWEEN 0 AND n_words - window_words, {match_count_sql}, 0) >= needed"
    )


def _merge_match_spans(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent matches into spans and collect the matched item ids.

    Starts and ends are sorted, so a span closes wherever the next start is greater than the current end.
    """
    spans_sql = """zip_with(
        filter(starts, (start, place) -> coalesce(start > get(ends, place - 1), true)),
        filter(ends, (stop, place) -> coalesce(stop < get(starts, place + 1), true)),
        (start, stop) -> named_struct('start', start, 'end', stop))"""
    window_to_item = item_windows.select("window_key", "item_id").distinct()
    matched_items = lookup(
        project(matches, "text_key", window_key="explode(window_keys)"),
        window_to_item,
        ["window_key"],
        "inner",
    )
    items_by_text = aggregate_by(
        matched_items, ["text_key"], item_ids="sort_array(collect_set(item_id))"
    )
    return (
        project(matches, "text_key", spans=spans_sql)
        .join(items_by_text, "text_key", "left")
        .hint("rebalance")
    )


def _iter_batches(*arrays: np.ndarray) -> Iterator[list[np.ndarray]]:
    for start in range(0, len(arrays[0]), _BATCH_ROWS):
        yield [values[start : start + _BATCH_ROWS] for values in arrays]
