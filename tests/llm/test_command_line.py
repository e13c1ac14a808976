import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.samples import DOCUMENT_SCHEMA, table
from tillworks.llm.__main__ import main


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    table(
        spark, [(1, "Under the MIT license."), (2, None)], DOCUMENT_SCHEMA
    ).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_job_writes_output_and_fails_if_path_exists(spark, corpus, tmp_path):
    output_path = str(tmp_path / "findings")
    main(["licenses", corpus, output_path], spark)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["licenses", corpus, output_path], spark)
    assert pq.read_table(output_path).sort_by("doc_id")["labels"].to_pylist() == [
        "mit",
        "",
    ]


def test_shard_job_writes_full_documents(spark, corpus, tmp_path):
    main(["shard", corpus, str(tmp_path / "shards")], spark)
    output_table = pq.read_table(tmp_path / "shards").sort_by("doc_id")
    assert output_table["text"].to_pylist() == ["Under the MIT license.", None]
    assert sorted(output_table["shard"].to_pylist()) == [0, 1]


def test_chats_job_writes_formatted_text_and_loss_spans(spark, tmp_path):
    # Synthetic conversation.
    turns = [(7, 1, "assistant", "A"), (7, 0, "user", "Q")]
    turns_df = table(
        spark, turns, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )
    turns_df.write.parquet(f"{tmp_path}/conversations.parquet")
    main(["chats", str(tmp_path), f"{tmp_path}/formatted"], spark)
    [chat] = pq.read_table(tmp_path / "formatted").to_pylist()
    assert (
        chat["formatted"]
        == "<|im_start|>user\nQ<|im_end|>\n<|im_start|>assistant\nA<|im_end|>\n"
    )
    assert chat["loss_spans"] == [{"start": chat["formatted"].index("A"), "length": 1}]
