"""Predefined jobs over a corpus directory. Each applies one operator to a whole table.

For large outputs, such as token ids or shard files, the job returns a manifest with checksums.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm import corpus
from tillworks.llm.chat_format import format_chats, collect_turns
from tillworks.llm.corpus import read_table
from tillworks.llm.decontamination import find_contamination
from tillworks.llm.html_extraction import extract_main_text
from tillworks.llm.language_id import identify_language, train_language_model
from tillworks.llm.license_templates import BASE_PHRASES
from tillworks.llm.licenses import scan_licenses
from tillworks.llm.line_dedup import drop_boilerplate_lines
from tillworks.llm.packing import pack_pieces
from tillworks.llm.quality_rules import apply_quality_rules, compute_quality_cutoffs
from tillworks.llm.sharding import shuffle_into_shards, write_shards
from tillworks.llm.simhash import near_duplicate_groups
from tillworks.llm.text_signals import SIGNALS, with_signals
from tillworks.operators.frames import with_columns, project
from tillworks.sources.scratch import materialize, new_scratch_path


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences.

    Each chunk is represented by a checksum to avoid shuffling its token ids.
    """
    chunks_df = corpus.checksummed_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_file
    )
    return pack_pieces(chunks_df.drop("ids"), corpus.WINDOW)


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents in random order to shards with equal row counts and return a manifest of their contents."""
    shuffled_df = shuffle_into_shards(
        read_table(spark, data_dir, "documents"), corpus.SHARDS, keys=["doc_id"]
    )
    return write_shards(shuffled_df, output_dir or new_scratch_path(spark)).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint in hex and the least id among its near duplicates."""
    docs = read_table(spark, data_dir, "documents")
    groups_df = near_duplicate_groups(
        docs, corpus.SIMHASH_SHINGLE_WORDS, corpus.SIMHASH_MAX_DISTANCE
    )
    return with_columns(groups_df, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, with a count and checksum of the matched item ids."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and whether it passes the quality rules calibrated for its language."""
    signals_df = materialize(
        with_signals(read_table(spark, data_dir, "documents")).select(
            "doc_id", "lang", *SIGNALS
        )
    )
    evaluated_df = apply_quality_rules(
        signals_df,
        compute_quality_cutoffs(signals_df, read_table(spark, data_dir, "labels")),
    )
    return evaluated_df.select(
        "doc_id", *SIGNALS, "base_failed", "kept", "failed_rules"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, top score, and first and last match of the three base phrases."""
    scanned_df = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return project(
        with_columns(
            scanned_df,
            base=f"filter(licenses, found -> found.template < {len(BASE_PHRASES)})",
        ),
        "doc_id",
        "n_words",
        n_base="bigint(size(base))",
        first_word="array_min(base.start)",
        last_word="array_max(base.start)",
        base_labels="array_join(sort_array(array_distinct(base.label)), ',')",
        labels="array_join(sort_array(array_distinct(licenses.label)), ',')",
        score="coalesce(array_max(licenses.score), 0D)",
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines repeated across a source's documents and return each text with total and dropped line counts."""
    return drop_boilerplate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )


# DuckDB equivalent of texts_without_boilerplate that compares the line text directly.
TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH split AS (
    SELECT doc_id, source, text, string_split(text, chr(10)) AS lines FROM documents WHERE text != ''
), lines AS (
    SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS trimmed
    FROM (
        SELECT doc_id, source, md5(text) AS page, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split
    )
), hosts AS (
    SELECT source, count(DISTINCT page) AS host_pages FROM lines GROUP BY source
), boilerplate AS (
    SELECT source, trimmed, true AS dropped
    FROM lines JOIN hosts USING (source)
    WHERE trimmed != ''
    GROUP BY source, trimmed, host_pages
    HAVING count(DISTINCT page) >= 3 AND count(DISTINCT page) / host_pages > 0.02
), rewritten AS (
    SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped_lines,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE dropped IS NULL), '') AS kept
    FROM lines LEFT JOIN boilerplate USING (source, trimmed)
    GROUP BY doc_id
)
SELECT doc_id, source, coalesce(kept, text) AS text, coalesce(n_lines, 0) AS n_lines,
    coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM documents LEFT JOIN rewritten USING (doc_id)
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted_df.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "content_path",
        "by_consensus",
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask, splitting very long ones into numbered parts."""
    return format_chats(
        collect_turns(read_table(spark, data_dir, "conversations"))
    ).drop("turns")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    split_df = project(
        docs, "doc_id", "text", "lang", held_out="crc32(string(doc_id)) % 4 <=> 2"
    )
    model = train_language_model(split_df.filter("NOT held_out"))
    return identify_language(split_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
