"""Tests for invalid UTF-8, which is common in crawled text and which Parquet does not reject."""

import pytest

from tests.llm.samples import sort_rows, generate_text, table
from tillworks.llm.corpus import checksummed_pieces
from tillworks.llm.decontamination import find_contamination
from tillworks.llm.html_extraction import extract_main_text
from tillworks.llm.language_id import identify_language, train_language_model
from tillworks.llm.simhash import near_duplicate_groups

# Deliberately invalid UTF-8: a Latin-1 byte and a truncated multi-byte sequence.
INVALID_UTF8_TEXTS = [
    generate_text(1, 12).encode() + b" caf\xe9 " + generate_text(2, 12).encode(),
    b"it costs 5 \xe2\x82",
]

JOBS = {
    "tokens": checksummed_pieces,
    "fingerprints": near_duplicate_groups,
    "leaks": lambda docs: find_contamination(docs, docs.toDF("item_id", "text")),
    "pages": lambda docs: extract_main_text(
        docs.selectExpr("doc_id", "'example.org' AS url", "text AS html")
    ),
    "languages": lambda docs: identify_language(
        docs, train_language_model(docs, "doc_id")
    ).drop("text"),
}


@pytest.mark.parametrize("job", JOBS)
def test_invalid_bytes_are_treated_as_replacement_characters(spark, job):
    def run_job(texts):
        binary_df = table(spark, list(enumerate(texts)), "doc_id BIGINT, text BINARY")
        return sort_rows(
            JOBS[job](binary_df.selectExpr("doc_id", "string(text) AS text")).collect()
        )

    assert run_job(INVALID_UTF8_TEXTS) == run_job(
        [text.decode(errors="replace").encode() for text in INVALID_UTF8_TEXTS]
    )
