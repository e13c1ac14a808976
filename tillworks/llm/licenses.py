"""Detect license notices using a positional index of rare words.

The first pass computes the document frequency of each template word. The words with the highest inverse document
frequency in each key phrase are indexed with their offsets. The second pass looks up the indexed words in each text,
intersects their positions by offset, and verifies the key phrases at those candidates. Key phrases are required, so
the index has no false negatives: frequencies affect only verification cost, never results. No text is shuffled.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.llm.columns import wrap_row, unwrap_row
from tillworks.llm.license_templates import TEMPLATES, Template
from tillworks.llm.tasks import as_bytes, map_slices, apply_text_udf
from tillworks.llm.words import plain_words

_INDEXED_WORDS_PER_PHRASE = 2

_SCAN_SCHEMA = """STRUCT<
    n_words: BIGINT,
    licenses: ARRAY<STRUCT<start: BIGINT, end: BIGINT, template: INT, label: STRING, score: DOUBLE>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.6,
    max_drift: int = 4,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches in the full ``text``.

    A match contains all key phrases verbatim and in order, each within ``max_drift`` words of its expected position
    relative to the previous phrase. Its ``score`` is the fraction of template words matched in order, and must be at
    least ``min_score``. Each match also has a ``label``, the ``template`` index, and the word offsets ``start`` and
    ``end`` (exclusive) spanned by the key phrases. Matches may overlap and are sorted by position. Case and ASCII
    punctuation are ignored.

    Null text has no words and no matches. All rows and other columns are preserved; ids are unused.
    """
    notices = [Notice.parse(template) for template in templates]
    index = LicenseIndex(
        notices,
        document_frequencies(
            docs, {word for notice in notices for word in notice.words}
        ),
    )

    def scan_batch(texts: pa.Array) -> list[tuple]:
        return [
            (len(words), index.search(words, min_score, max_drift))
            for words in map(plain_words, as_bytes(texts))
        ]

    scanned = wrap_row(
        docs, scan=apply_text_udf(docs.sparkSession, scan_batch, _SCAN_SCHEMA)
    )
    return unwrap_row(scanned, n_words="scan.n_words", licenses="scan.licenses")


def document_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """Count the documents containing each vocabulary word. Words that never occur are omitted."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text for batch in batches for text in as_bytes(batch["text"]))
        counts = Counter(
            word
            for text in texts
            for word in vocabulary.intersection(plain_words(text))
        )
        yield pa.record_batch(
            {
                "word": pa.array([*counts], pa.binary()),
                "n": pa.array(counts.values(), pa.int64()),
            }
        )

    totals = (
        map_slices(docs.select("text"), count_partition, "word BINARY, n BIGINT")
        .groupBy("word")
        .sum("n")
    )
    return {bytes(word): doc_count for word, doc_count in totals.collect()}


class Notice(NamedTuple):
    """A tokenized template with the word ranges of its key phrases."""

    label: str
    words: list[bytes]
    phrases: list[range]

    @classmethod
    def parse(cls, template: Template) -> "Notice":
        words, spans = [], []
        for text in re.split(r"\[(.*?)]", template.text, flags=re.DOTALL):
            start = len(words)
            words += plain_words(text.encode())
            spans.append(range(start, len(words)))
        if len(spans) == 1 or not all(spans[1::2]):
            raise ValueError(
                f"a template of {template.label} has no key phrase, or an empty one"
            )
        return cls(template.label, words, spans[1::2])


class LicenseIndex:
    """An inverted index of the rarest words in each key phrase and their offsets within it."""

    def __init__(self, notices: Sequence[Notice], frequencies: Mapping[bytes, int]):
        self._notices = notices
        self.postings: dict[bytes, list[tuple[int, range, int]]] = defaultdict(list)
        self._needed = Counter()
        for template_id, notice in enumerate(notices):
            for phrase in notice.phrases:
                rarest = sorted(
                    (frequencies.get(notice.words[pos], 0), pos) for pos in phrase
                )
                for _, pos in rarest[:_INDEXED_WORDS_PER_PHRASE]:
                    self.postings[notice.words[pos]].append(
                        (template_id, phrase, pos - phrase.start)
                    )
                    self._needed[template_id] += 1
        self._indexed = frozenset(self.postings)

    def search(
        self, words: list[bytes], min_score: float, max_drift: int
    ) -> list[tuple]:
        """Return the matches in a tokenized text as (start, end, template index, label, score) tuples."""
        matches = []
        for template_id, candidates in self._candidates(words).items():
            label, notice_words, phrases = notice = self._notices[template_id]
            verified_starts = [
                sorted(
                    pos
                    for pos in candidates[phrase]
                    if words[pos : pos + len(phrase)]
                    == [notice_words[i] for i in phrase]
                )
                for phrase in phrases
            ]
            for start in verified_starts[0]:
                end = _find_match_end(start, phrases, verified_starts, max_drift)
                if (
                    end
                    and (score := _coverage(notice, words, start, end, max_drift))
                    >= min_score
                ):
                    matches.append((start, end, template_id, label, score))
        return sorted(matches)

    def _candidates(self, words: list[bytes]) -> dict[int, dict[range, set[int]]]:
        """Return candidate start positions per phrase for each template whose indexed words are all present."""
        matched_words = self._indexed.intersection(words)
        hit_counts = Counter(
            template_id
            for word in matched_words
            for template_id, _, _ in self.postings[word]
        )
        candidates = {
            template_id: {}
            for template_id, hits in hit_counts.items()
            if hits == self._needed[template_id]
        }
        positions_by_word = defaultdict(list)
        for pos, word in enumerate(words if candidates else ()):
            if word in matched_words:
                positions_by_word[word].append(pos)
        for word, positions in positions_by_word.items():
            for template_id, phrase, offset in self.postings[word]:
                if template_id in candidates:
                    starts = {pos - offset for pos in positions if pos >= offset}
                    candidates[template_id][phrase] = (
                        candidates[template_id].get(phrase, starts) & starts
                    )
        return candidates


def _find_match_end(
    start: int, phrases: list[range], occurrences: list[list[int]], max_drift: int
) -> int | None:
    """Return the earliest end of a match at ``start``, or None if its phrases don't align within ``max_drift``."""
    ends = {start + len(phrases[0])}
    for previous, phrase, starts in zip(phrases, phrases[1:], occurrences[1:]):
        gap = phrase.start - previous.stop
        min_gap, max_gap = max(gap - max_drift, 0), gap + max_drift
        valid_starts = (
            starts[
                bisect_left(starts, end + min_gap) : bisect_right(starts, end + max_gap)
            ]
            for end in ends
        )
        ends = {pos + len(phrase) for positions in valid_starts for pos in positions}
    return min(ends, default=None)


def _coverage(
    notice: Notice, words: list[bytes], start: int, end: int, max_drift: int
) -> float:
    """Return the fraction of the notice's words matched in order in the region around the key phrases."""
    if sum(map(len, notice.phrases)) == len(notice.words):
        return 1.0
    prefix_length = notice.phrases[0].start
    suffix_length = len(notice.words) - notice.phrases[-1].stop
    region = words[
        max(start - prefix_length - max_drift, 0) : end + suffix_length + max_drift
    ]
    blocks = SequenceMatcher(
        a=notice.words, b=region, autojunk=False
    ).get_matching_blocks()
    return sum(block.size for block in blocks) / len(notice.words)
