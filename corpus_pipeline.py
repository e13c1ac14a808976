"""From raw documents to packed training sequences: filter, clean, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the previous stage's output and the corpus directory, which also contains the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns. See the underlying
operators for how nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillworks.llm.columns import wrap_row, unwrap_row
from tillworks.llm.corpus import (
    SIMHASH_MAX_DISTANCE,
    SIMHASH_SHINGLE_WORDS,
    WINDOW,
    checksummed_pieces,
    read_table,
)
from tillworks.llm.decontamination import drop_contaminated
from tillworks.llm.line_dedup import drop_boilerplate_lines
from tillworks.llm.packing import pack_pieces
from tillworks.llm.quality_rules import drop_low_quality
from tillworks.llm.simhash import drop_near_duplicates
from tillworks.sources.folders import Folder
from tillworks.sources.scratch import create_scratch_folder, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. No documents are dropped."""
    wrapped_df = wrap_row(docs, source="source", text="text")
    # Blank the original text in the struct to avoid carrying it alongside the cleaned text.
    cleaned_df = drop_boilerplate_lines(
        wrapped_df.withColumn("row", wrapped_df.row.withField("text", lit("")))
    )
    return unwrap_row(cleaned_df, "text", n_chars="bigint(length(text))")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    return drop_near_duplicates(docs, SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position, for ``assemble_sequences`` to concatenate."""
    return pack_pieces(checksummed_pieces(docs), WINDOW)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet for the next stage to read.

    If ``work_dir`` is set, outputs are kept there under their stage names, and an interrupted run resumes after the
    last completed stage.
    """
    folder = Folder(spark, work_dir) if work_dir else create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        if not folder.exists(stage_name):
            with folder.creating(stage_name) as path, scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(folder.path(stage_name))
    return docs
