import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.samples import (
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    get_sample_data_dir,
    with_edge_case_rows,
)
from tillworks.llm.corpus import read_table
from tillworks.llm.language_id import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from tillworks.llm.queries import predicted_languages

# Syllables for each synthetic language.
SYLLABLES = {"aa": "ka lo mi ten sur", "bb": "ka sch ung ei tz", "cc": "да ни ко ст ро"}


def build_model(*entries: tuple) -> LanguageModel:
    *columns, freqs = zip(*entries)
    return LanguageModel(
        pa.table(
            [*columns, [*map(math.log, freqs)]],
            ["width", "feature", "lang", "log_frequency"],
        )
    )


def test_prefers_known_words_then_backs_off_to_longest_known_ngrams():
    model = build_model(
        (0, "abc", "word", 0.1),
        (3, "abc", "three", 0.1),
        (2, "ab", "two", 0.1),
        (1, "a", "one", 0.1),
    )
    predictions = model.predict(
        ["ABC!", "abcd", "abx", "xa", "zzz", "12 ?", "abc abx abx"]
    )
    assert [language for language, _ in predictions] == [
        "word",
        "three",
        "two",
        "one",
        "one",
        "und",
        "two",
    ]
    assert [score for _, score in predictions[:6]] == pytest.approx(
        [0.4, 0.4, 0.4, 0.4, 0.25, 0]
    )


def test_training_computes_frequencies_from_all_labelled_text(spark):
    rows = [
        (1, "Ab ab, B2c", "x"),
        (1, "Ab ab, B2c", "x"),
        (None, "c", "y"),
        (3, None, "z"),
        (4, "unlabelled", None),
    ]
    entries = train_language_model(
        create_documents_df(spark, rows), max_ngram=2
    ).entries.to_pylist()
    counts = {
        ("x", 0): Counter(["ab", "ab", "b", "c"]),
        ("x", 1): Counter("ababbc"),
        ("x", 2): Counter([" a", "ab", "b "] * 2 + [" b", "b ", " c", "c "]),
        ("y", 0): Counter("c"),
        ("y", 1): Counter("c"),
        ("y", 2): Counter([" c", "c "]),
    }
    expected = {
        (*key, text): math.log(n / freqs.total())
        for key, freqs in counts.items()
        for text, n in freqs.items()
    }
    actual = {
        (row["lang"], row["width"], row["feature"]): row["log_frequency"]
        for row in entries
    }
    assert actual == pytest.approx(expected)


def test_size_limited_model_classifies_edge_cases_and_untruncated_long_texts(spark):
    train_rows = [
        (n, generate_text(n, 300, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(10)
    ]
    model = train_language_model(
        create_documents_df(spark, train_rows), max_entries=500
    )
    assert 400 < len(model.entries) <= 500

    mostly_bb = f"{generate_text(1, 50_000, SYLLABLES['aa'])} {generate_text(2, 150_000, SYLLABLES['bb'])}"
    rows = with_edge_case_rows(
        [generate_text(50, 5, SYLLABLES["cc"]), mostly_bb, "42 🙂"]
    )
    result_df = identify_language(create_documents_df(spark, rows), model)
    results = result_df.collect()
    predictions = sorted(
        (row.doc_id, row.lang_pred) for row in results if row.doc_id in (0, 1)
    )
    assert predictions == [(0, "cc"), (0, "cc"), (1, "bb")]
    for row in results:
        assert (
            (row.lang_pred != "und")
            == any(map(str.isalpha, row.text or ""))
            == (0 < row.score <= 1)
        )
    assert len(results) == len(rows)
    assert_columns_preserved(result_df)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(create_documents_df(spark, []))
    assert identify_language(create_documents_df(spark, [(1, "text")]), model).first()[
        -2:
    ] == ("und", 0)
    assert identify_language(create_documents_df(spark, []), model).isEmpty()


def test_accuracy_on_held_out_sample_documents(spark):
    labels = {
        row.doc_id: row.lang
        for row in read_table(spark, get_sample_data_dir(), "documents").collect()
    }
    held_out = [
        row
        for row in predicted_languages(spark, get_sample_data_dir()).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        n for n in labels if zlib.crc32(str(n).encode()) % 4 == 2
    }
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out) / len(held_out)
        > 0.97
    )
