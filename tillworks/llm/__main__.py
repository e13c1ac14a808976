"""Apply one operator to a corpus folder and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillworks.llm import queries
from tillworks.session import build_session
from tillworks.sources.scratch import scratch_scope

JOBS = {
    "extract": queries.page_texts,
    "language": queries.predicted_languages,
    "quality": queries.quality_verdicts,
    "licenses": queries.license_findings,
    "boilerplate": queries.texts_without_boilerplate,
    "near-duplicates": queries.simhash_groups,
    "leaks": queries.benchmark_overlap,
    "chats": queries.chat_transcripts,
    "pack": queries.packed_sequences,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillworks.llm", description=__doc__
    )
    parser.add_argument("job", choices=[*JOBS, "shard"])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a folder that doesn't exist yet")
    args = parser.parse_args(argv)

    spark = spark or build_session()
    with scratch_scope(spark):
        if args.job == "shard":
            queries.shuffled_shards(spark, args.corpus, args.output)
        else:
            JOBS[args.job](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
