"""Tokenize documents and split the token ids into chunks that fit the training context window."""

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from tillworks.llm.tasks import as_bytes, map_slices

ID_TYPE = np.dtype("<u4")

# About 100 MB per Python worker.
_MAX_CACHED_WORDS = 700_000
_WORDS_PER_CALL = 200

# A fast path is used only if it matches full-text encoding on these texts and on the tokenizer's added tokens.
_PROBE_TEXTS = [
    "The  Quick fox,\tit's 42.\n\nDONE., Ça va?\r\n e.g. end. ",
    " a b",
    "Word",
    "word, ",
    "日本 語.",
]


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the ids into chunks of at most ``max_length`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers). A document that fits in one chunk is never split.

    Null or empty text yields one chunk containing only ``eos_id``. Each row is treated as a separate document, even
    with a null or duplicate id. Other columns are not read. ``tokenizer_file`` is a JSON file in the ``tokenizers``
    format; its contents are broadcast, so it doesn't need to exist on the executors.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(tokenizer_broadcast.value)
        for batch in batches:
            encoded_docs = [
                ids + eos_bytes
                for ids in as_bytes(encoder.encode(batch["text"].cast(pa.string())))
            ]
            chunks = [
                (
                    row_index,
                    start,
                    min(max_length, num_tokens - start),
                    num_tokens,
                    ids[start * id_size : (start + max_length) * id_size],
                )
                for row_index, ids in enumerate(encoded_docs)
                for num_tokens in [len(ids) // id_size]
                for start in range(0, num_tokens, max_length)
            ]
            row_indices, *chunk_columns = map(pa.array, zip(*chunks))
            yield pa.record_batch(
                [batch["doc_id"].take(row_indices), *chunk_columns],
                "doc_id start length doc_tokens ids".split(),
            )

    doc_id_type = docs.select("doc_id").dtypes[0][1]
    schema = f"doc_id {doc_id_type}, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
    return map_slices(docs.select("doc_id", "text"), tokenize_batches, schema)


class Encoder:
    """Tokenizer wrapper that encodes each distinct word once and caches its token ids, if the tokenizer allows it.

    This is several times faster, and exact for tokenizers that discard whitespace and never merge across it. Other
    tokenizers fall back to full-text encoding. ``encode`` maps an array of texts to an array of packed token ids.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_line = Tokenizer.from_str(tokenizer.to_str())
        self._by_line.add_tokens([AddedToken("\n", normalized=False)])
        self._known: dict[bytes, bytes] = {}
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._as_written = "|".join(
            [r"[^\x00-\x7F]", *(rf"(?i:\Q{content}\E)" for content in added_tokens)]
        )
        probes = pa.array([*_PROBE_TEXTS, *added_tokens])
        expected = self._whole(probes)
        self.encode = next(
            strategy
            for strategy in (self._by_stem, self._by_word, self._whole)
            if strategy(probes) == expected
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        return _encode_distinct_words(texts, self._remembered)

    def _by_stem(self, texts: pa.Array) -> pa.Array:
        """Encode for uncased tokenizers that split off punctuation, so "Word," and "word" share a cache entry.

        Words are not normalized if they are non-ASCII or resemble an added token, as added tokens are case-sensitive.
        """

        def encode_words(words: pa.Array) -> pa.Array:
            normalized_words = pc.replace_substring_regex(
                pc.ascii_lower(words), r"([a-z])([.,])", r"\1 \2"
            )
            return self._by_word(
                pc.if_else(
                    pc.match_substring_regex(words, self._as_written),
                    words,
                    normalized_words,
                )
            )

        return _encode_distinct_words(texts, encode_words)

    def _remembered(self, words: pa.Array) -> pa.Array:
        """Encode words through the cache. Frequent words appear early, so a full cache evicts its newest entries."""
        if len(self._known) > _MAX_CACHED_WORDS:
            for _ in range(len(self._known) - _MAX_CACHED_WORDS * 3 // 4):
                self._known.popitem()
        cache_keys = as_bytes(words)
        encoded_words = list(map(self._known.get, cache_keys))
        miss_indices = [i for i, ids in enumerate(encoded_words) if ids is None]
        for start in range(0, len(miss_indices), _WORDS_PER_CALL):
            batch_indices = miss_indices[start : start + _WORDS_PER_CALL]
            for i, ids in zip(
                batch_indices,
                self._listed([cache_keys[i] for i in batch_indices]),
                strict=True,
            ):
                encoded_words[i] = self._known[cache_keys[i]] = ids
        return pa.array(encoded_words, pa.binary())

    def _listed(self, words: list[bytes]) -> list[bytes]:
        """Encode words as one newline-delimited text, which is much cheaper than one tokenizer call per word."""
        [encoding] = self._by_line.encode_batch_fast(
            [b"\n".join(words).decode() + "\n"], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        end_offsets = np.flatnonzero(ids == ids[-1]) * ID_TYPE.itemsize
        packed_ids = ids.tobytes()
        return [
            packed_ids[start:end]
            for start, end in zip(
                [0, *(end_offsets + ID_TYPE.itemsize).tolist()], end_offsets.tolist()
            )
        ]


def _encode_distinct_words(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.dictionary_encode()
    ids = encode_words(words.dictionary).take(words.indices)
    return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> Encoder:
    """Return the worker's encoder, reusing its cache across tasks. Parallelism defaults to off as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_buffer(definition))
