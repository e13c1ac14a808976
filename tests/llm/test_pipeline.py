import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    sort_rows,
    generate_text,
    table,
)

LEAKED_TEXT = generate_text(500, 30)


def write_corpus(spark, data_dir, rows, labels) -> str:
    create_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, [(1, LEAKED_TEXT)], "item_id BIGINT, text STRING").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_resumes_on_rerun(spark, tmp_path, monkeypatch):
    texts = {
        n: f"{generate_text(n, 80)}\nAll our pages end like this." for n in range(200)
    }
    texts |= {n: generate_text(n, 80).replace(" ", " | ") for n in range(200, 210)}
    texts |= {
        300: generate_text(1, 80).upper(),
        301: generate_text(2, 80),
        302: f"{generate_text(302, 80)} {LEAKED_TEXT}",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, start=400))
    rows = [(doc_id, text, "xx", "site") for doc_id, text in texts.items()]
    rows += [rows[0], (None, generate_text(600, 80), None, None)]
    data_dir = write_corpus(
        spark, tmp_path, rows, [(n, int(n < 200)) for n in range(205)]
    )

    pieces = corpus_pipeline.run(spark, data_dir, f"{data_dir}/work").collect()

    def read_doc_ids(stage):
        return sorted(
            pq.read_table(f"{data_dir}/work/{stage}")["doc_id"]
            .fill_null(-1)
            .to_pylist()
        )

    assert (
        read_doc_ids("quality_rules")
        == read_doc_ids("line_dedup")
        == [-1, 0, *range(200), 300, 301, 302]
    )
    assert read_doc_ids("near_dedup") == [-1, *range(200), 302]
    assert (
        read_doc_ids("decontamination") == read_doc_ids("packing") == [-1, *range(200)]
    )
    clean_df = spark.read.parquet(f"{data_dir}/work/decontamination")
    assert clean_df.columns == create_documents_df(spark, []).columns
    assert clean_df.filter("doc_id = 7").first()[:5] == (
        7,
        generate_text(7, 80),
        "xx",
        "site",
        len(generate_text(7, 80)),
    )
    assert_columns_preserved(clean_df)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert sort_rows(
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/work").collect()
    ) == sort_rows(pieces)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
