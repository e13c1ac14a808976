"""Read and write CSV files in a lossless dialect.

Files are UTF-8 with a header. Quotes are escaped by doubling, backslashes are literal, an empty field is null
and ``""`` is an empty string. Whitespace and line breaks within values are preserved.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.operators.frames import with_columns, project, aggregate_by
from tillworks.sources.folders import Folder

CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's default formats truncate to milliseconds.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_CURRENT, _REPLACED = "current", "replaced-"


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a DataFrame as CSV to a new directory. A ``compression`` such as 'gzip' makes the files non-splittable."""
    df.write.options(
        **CSV_OPTIONS, **_TIMESTAMP_FORMAT_OPTIONS, header="true", lineSep="\n"
    ).csv(path, compression=compression)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files, failing on a malformed record or a header that doesn't match the schema.

    An initial scan checks for lines that end inside a quoted field. If there are none, large files are split across
    tasks; otherwise ``multiLine`` is enabled and each file must be read by a single task.
    """
    has_unclosed_quote = """(length(value) - length(replace(value, '"'))) % 2 = 1"""
    is_multiline = not spark.read.text(path).filter(has_unclosed_quote).isEmpty()
    # Spark reads a value equal to nullValue as null even when quoted, so use a sentinel that never occurs in the data.
    options = {
        "header": "true",
        "multiLine": is_multiline,
        "enforceSchema": "false",
        "nullValue": uuid4().hex,
    }
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, **options, mode="FAILFAST")
        .csv(path)
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the lowercase column names from the CSV header."""
    return [
        name.lower()
        for name in spark.read.options(**CSV_OPTIONS, header="true").csv(path).columns
    ]


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files in a directory as rows of ``file_name``, ``line_no`` and ``line_text``.

    Large files are read in blocks. Lines are numbered within each block, then offset by the total line count of
    the preceding blocks.
    """
    lines = project(
        spark.read.text(path),
        file_name="_metadata.file_name",
        block="_metadata.file_block_start",
        read_order="monotonically_increasing_id()",
        line_text="value",
    )
    block_offsets = with_columns(
        aggregate_by(lines, ["file_name", "block"], size="count(*)"),
        lines_before="sum(size) OVER (PARTITION BY file_name ORDER BY block) - size",
    )
    numbered_lines = with_columns(
        lines,
        place="row_number() OVER (PARTITION BY file_name, block ORDER BY read_order)",
    )
    return numbered_lines.join(block_offsets, ["file_name", "block"]).selectExpr(
        "file_name", "lines_before + place AS line_no", "line_text"
    )


def get_current_extract_path(spark: SparkSession, extract_dir: str) -> str:
    """Return the stable path from which dashboards read an extract."""
    return Folder(spark, extract_dir).path(_CURRENT)


def publish_extract(df: DataFrame, extract_dir: str) -> DataFrame:
    """Write a DataFrame as CSV to ``<extract_dir>/current`` and read it back.

    The output is staged and renamed into place once complete. The previous extract is kept as ``replaced-<number>``.
    """
    folder = Folder(df.sparkSession, extract_dir)
    with folder.creating(_CURRENT) as staging_path:
        write_csv(df, staging_path)
        if folder.exists(_CURRENT):
            last_version = max(
                (
                    int(name.removeprefix(_REPLACED))
                    for name in folder.names(".", _REPLACED)
                ),
                default=0,
            )
            folder.rename(_CURRENT, f"{_REPLACED}{last_version + 1:06d}")
    return read_csv(df.sparkSession, folder.path(_CURRENT), df.schema)
