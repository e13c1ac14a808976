"""Small synthetic corpora for tests."""

import os
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = "row text_key ticket bucket count n_words fingerprint component stratum host lines kept member a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two WORDS",
    "ÉCOLE école İstanbul ΣΟΦΟΣ straße J̌ 日本語のテキスト 🙂🙂 a b c d e\x1cf \x00 nul",
    "1234 !!! ### $%& <|endoftext|> it's DONE., e.g. end.",
    "same line\r\nsame line\r\n\n\nsame line\n",
    "la " * 300,
    "x" * 20_000,
]


def get_sample_data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ten sur ba ne di ro vu"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang[, source]]) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Return (doc_id, text) rows for ``texts``, then the edge-case texts, a duplicate row and a row with a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, generate_text(999, 60))]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def assert_columns_preserved(df: DataFrame, *overwritten: str) -> None:
    """Assert that conflicting columns not in ``overwritten`` keep their values and that column names are unique."""
    assert {
        row[name]
        for row in df.collect()
        for name in CONFLICTING_COLUMNS
        if name not in overwritten
    } == {"mine"}
    assert len(set(df.columns)) == len(df.columns)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
