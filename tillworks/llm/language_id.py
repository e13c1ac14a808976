"""Word-based language identification with backoff to progressively shorter character n-grams.

See Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016). Known words are scored
by their log frequency in each language. Out-of-vocabulary words get the mean score of their longest known n-grams.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tillworks.llm.columns import wrap_row, column, unwrap_row
from tillworks.llm.tasks import map_slices, apply_text_udf
from tillworks.operators.frames import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillworks.sources.scratch import materialize, create_scratch_folder

UNDETERMINED = "und"

_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")

# Longer runs of letters, as in scripts without spaces, are learned through their n-grams only.
_MAX_WORD_LENGTH = 40

# A task flushes its partial counts once it holds more than this many entries.
_COUNTS_PER_TASK = 500_000

_ENTRY_COLUMNS = ["width", "feature", "lang", "log_frequency"]


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies of words and n-grams per language.

    Attributes:
        entries: Table of ``width`` (n-gram size, or 0 for a word), ``feature``, ``lang`` and ``log_frequency``.
            Can be saved as a Parquet file.
    """

    entries: pa.Table

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Return each text's language and confidence (softmax of mean word scores). Ties go to the first by name."""
        tokenized = [_WORD_PATTERN.findall(text.lower()) for text in texts]
        words = pa.array(
            list(chain.from_iterable(tokenized)), pa.string()
        ).dictionary_encode()
        if not len(words) or not len(self.entries):
            return [(UNDETERMINED, 0.0)] * len(texts)
        languages, _, scores = self._tables

        word_features = [
            self._features(word)
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        feature_ids = np.fromiter(chain.from_iterable(word_features), int)
        feature_parents, feature_counts = _parent_indices_and_lengths(word_features)
        word_parents, word_counts = _parent_indices_and_lengths(tokenized)
        word_ids = words.indices.to_numpy()
        mean_scores = np.empty((len(texts), len(languages)))
        for lang_index, lang_scores in enumerate(scores):
            word_scores = (
                np.bincount(
                    feature_parents, lang_scores[feature_ids], len(word_features)
                )
                / feature_counts
            )
            mean_scores[:, lang_index] = (
                np.bincount(word_parents, word_scores[word_ids], len(texts))
                / word_counts
            )

        confidences = 1 / np.exp(
            mean_scores - mean_scores.max(axis=1, keepdims=True)
        ).sum(axis=1)
        predictions = zip(tokenized, mean_scores.argmax(axis=1), confidences.tolist())
        return [
            (languages[best], score) if tokens else (UNDETERMINED, 0.0)
            for tokens, best, score in predictions
        ]

    def _features(self, word: str) -> list[int]:
        """Return the word's feature id, falling back to the ids of its longest known n-grams."""
        vocab = self._tables[1]
        if word in vocab[0]:
            return [vocab[0][word]]
        for width in range(len(vocab) - 1, 0, -1):
            if ngram_ids := [
                index
                for index in map(vocab[width].get, _ngrams(word, width))
                if index is not None
            ]:
                return ngram_ids
        return []

    @cached_property
    def _tables(self) -> tuple[list[str], list[dict[str, int]], np.ndarray]:
        """The sorted languages, a feature-to-id mapping per width, and the language-by-feature score matrix.

        Features unseen in a language are smoothed to half the lowest frequency in the model.
        """
        widths, features, labels, log_frequencies = (
            self.entries.select(_ENTRY_COLUMNS).to_pydict().values()
        )
        languages = sorted(set(labels))
        vocab = [{} for _ in range(max(widths) + 1)]
        feature_ids = []
        num_features = 0
        for width, feature in zip(widths, features):
            feature_ids.append(vocab[width].setdefault(feature, num_features))
            num_features += feature_ids[-1] == num_features
        scores = np.full(
            (len(languages), num_features), min(log_frequencies) - np.log(2), np.float32
        )
        scores[np.searchsorted(languages, labels), feature_ids] = log_frequencies
        return languages, vocab, scores


def train_language_model(
    docs: DataFrame, label: str = "lang", max_ngram: int = 5, max_entries: int = 300_000
) -> LanguageModel:
    """Train a model on the word and n-gram counts of all rows with a ``text`` and a label, including duplicates.

    Keeps up to ``max_entries`` entries with the highest relative frequency across all languages, which bounds the
    data collected and broadcast. Words are lowercased runs of letters. Counts are pre-aggregated per task and shuffled
    by feature, and n-grams are generated from distinct words only. Returns an empty model if there is no labelled text.
    """

    def count_words(counts: dict[tuple, Counter], batch: pa.RecordBatch) -> None:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            counts.setdefault((language, 0), Counter()).update(
                _WORD_PATTERN.findall(text.lower())
            )

    def count_ngrams(counts: dict[tuple, dict], batch: pa.RecordBatch) -> None:
        for language, word, word_count in zip(*batch.to_pydict().values()):
            for width in range(1, max_ngram + 1):
                ngrams = counts.setdefault((language, width), {})
                for ngram in _ngrams(word, width):
                    ngrams[ngram] = ngrams.get(ngram, 0) + word_count

    labelled = docs.select(column(label).cast("string").alias("lang"), "text").filter(
        "lang IS NOT NULL"
    )
    with create_scratch_folder(docs.sparkSession) as folder:
        words = materialize(_count_features(labelled, count_words), folder)
        ngrams = materialize(
            _count_features(
                words.selectExpr("lang", "feature AS text", "uses"), count_ngrams
            ),
            folder,
        )
        counts = union_by_name([words, ngrams])
        totals = materialize(
            aggregate_by(counts, ["lang", "width"], total="sum(uses)"), folder
        )
        entries = project(
            counts.join(totals, ["lang", "width"]),
            *_ENTRY_COLUMNS[:-1],
            log_frequency="ln(uses / total)",
        )
        top_entries = _filter_most_frequent(
            entries.filter(f"length(feature) <= {_MAX_WORD_LENGTH}"), max_entries
        )
        return LanguageModel(top_entries.toArrow())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), predicted from the full ``text`` only.

    Null text or text without letters gets ``und`` with score 0, as does all text if the model is empty. All rows
    and other columns are preserved; ids are unused.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        LanguageModel(model.entries)
    )
    prediction = apply_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts.to_pylist()),
        "STRUCT<lang: STRING, score: DOUBLE>",
    )
    return unwrap_row(
        wrap_row(docs, verdict=prediction),
        lang_pred="verdict.lang",
        score="verdict.score",
    )


def _ngrams(word: str, width: int) -> list[str]:
    """Return a word's character n-grams. For widths above 1, the word is padded with a space on each side."""
    padded = f" {word} " if width > 1 else word
    return [padded[start : start + width] for start in range(len(padded) - width + 1)]


def _count_features(
    df: DataFrame, update_counts: Callable[[dict, pa.RecordBatch], None]
) -> DataFrame:
    """Return total ``uses`` per feature. ``update_counts`` accumulates them in one mapping per language and width."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {}
        for batch in batches:
            update_counts(counts, batch)
            if sum(map(len, counts.values())) > _COUNTS_PER_TASK:
                yield from _flush_counts(counts)
        yield from _flush_counts(counts)

    partial_counts = map_slices(
        df, count_partition, "lang STRING, width BIGINT, feature STRING, uses BIGINT"
    )
    return aggregate_by(partial_counts, ["lang", "width", "feature"], uses="sum(uses)")


def _flush_counts(counts: dict[tuple, dict]) -> Iterator[pa.RecordBatch]:
    while counts:
        (language, width), counter = counts.popitem()
        table = {
            "lang": pa.repeat(language, len(counter)),
            "width": pa.repeat(width, len(counter)),
        }
        table |= {
            "feature": pa.array(counter.keys(), pa.string()),
            "uses": pa.array(counter.values(), pa.int64()),
        }
        yield pa.record_batch(table)


def _filter_most_frequent(entries: DataFrame, limit: int) -> DataFrame:
    """Keep at most ``limit`` of the most frequent entries, using a cutoff from a histogram with 1% bins."""
    binned = with_columns(entries, step="floor(100 * log_frequency)")
    min_bin = 1
    for bin_id, count in sorted(
        map(tuple, binned.groupBy("step").count().collect()), reverse=True
    ):
        if (limit := limit - count) >= 0:
            min_bin = bin_id
    return binned.filter(f"step >= {min_bin}").drop("step")


def _parent_indices_and_lengths(lists: list[list]) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent list index of each flattened element, and each list's length (1 if it is empty)."""
    lengths = np.fromiter(map(len, lists), int, len(lists))
    return np.repeat(np.arange(len(lists)), lengths), np.maximum(lengths, 1)
