"""Test that retrying a task that failed after emitting rows does not change the results."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.llm.samples import sort_rows, generate_text, table
from tillworks.llm.line_dedup import drop_boilerplate_lines
from tillworks.llm.packing import pack_pieces
from tillworks.llm.sharding import shuffle_into_shards
from tillworks.llm.simhash import drop_near_duplicates

OPERATORS = {
    "sharding": lambda df: shuffle_into_shards(
        df, shards=5, keys=["doc_id"], min_buckets=8
    ),
    "packing": lambda df: pack_pieces(df, window=64),
    "near duplicates": drop_near_duplicates,
    "boilerplate": drop_boilerplate_lines,
}


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task at the end of its first attempt and reversing each batch on retry."""

    def inject_failure(batches):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        yield from (batch if is_first_attempt else batch[::-1] for batch in batches)
        if is_first_attempt:
            raise RuntimeError("stopped by the test")

    return df.mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_independent_of_task_retries_and_partitioning(spark, name):
    rows = [
        (n, f"{generate_text(n % 40, 30)}\nFooter", "site", n % 50 + 1)
        for n in range(120)
    ]
    docs_df = table(
        spark, rows, "doc_id BIGINT, text STRING, source STRING, length BIGINT"
    )
    expected = OPERATORS[name](docs_df.coalesce(1)).collect()
    assert expected and sort_rows(
        OPERATORS[name](fail_first_attempt(docs_df.coalesce(2))).collect()
    ) == sort_rows(expected)
