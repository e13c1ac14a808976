"""Corpus table access and default settings for the built-in jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.tokens import tokenize_and_chunk

WINDOW = 4096
END_ID = 2
SHARDS = 40
SIMHASH_SHINGLE_WORDS = 3
SIMHASH_MAX_DISTANCE = 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path to the word-level BPE vocabulary in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def checksummed_pieces(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize and chunk documents with the default settings, adding a CRC-32 checksum of each chunk's token ids."""
    chunks = tokenize_and_chunk(
        docs, tokenizer_file or default_tokenizer(), END_ID, WINDOW
    )
    return chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )
