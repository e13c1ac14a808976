import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, takewhile
from math import comb

import numpy as np

from tests.llm.samples import (
    assert_columns_preserved,
    create_documents_df,
    sort_rows,
    get_physical_plan,
    generate_text,
    get_sample_data_dir,
    table,
    with_edge_case_rows,
)
from tillworks.llm.corpus import read_table
from tillworks.llm.quality_rules import drop_low_quality, compute_quality_cutoffs
from tillworks.llm.queries import quality_verdicts
from tillworks.llm.risk_control import Guarantee, allowed_failures, certify_cutoffs
from tillworks.llm.text_signals import SIGNALS, with_signals

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def reference_signals(text) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_brute_force(spark):
    # The long text has enough trigrams to cause 32-bit hash collisions.
    rows = with_edge_case_rows(
        [
            "a a a",
            "a a a a",
            "a b c x a b c",
            generate_text(1, 200_000),
            generate_text(2, 500, "a b"),
        ]
    )
    signals_df = with_signals(create_documents_df(spark, rows)).filter(
        "n_repeat_words >= 0"
    )
    expected = [(doc_id, *reference_signals(text)) for doc_id, text in rows]
    assert sort_rows(signals_df.select("doc_id", *SIGNALS).collect()) == sort_rows(
        expected
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(signals_df))
    assert_columns_preserved(signals_df, "n_words")


def test_allowed_failures_match_exact_binomial_distribution(spark):
    cases = [(n, risk) for n in (1, 89, 90, 500, 3000) for risk in (0.01, 0.05, 0.25)]
    result_df = table(spark, cases, "n BIGINT, risk DOUBLE").selectExpr(
        "*", allowed_failures("n", "risk", 0.01)
    )
    for n, risk, allowed in result_df.collect():
        p = Fraction(str(risk))
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        assert (
            allowed
            == len(list(takewhile(lambda probability: probability <= 0.01, cdf))) - 1
        )


def test_cutoffs_respect_risk_bound_per_stratum_with_zero_rejection_cost(spark):
    """Good documents' signals are uniform on [0, stratum number], so true false rejection rates are known."""
    rng = np.random.default_rng(3)
    rows = [
        (str(scale), good, *(scale * rng.uniform(0 if good else 0.5, 1, 2)).tolist())
        for scale in range(1, 31)
        for good in [True] * 800 + [False] * 400
    ]
    holdout_df = table(spark, rows, "stratum STRING, good BOOLEAN, a DOUBLE, b DOUBLE")
    cutoffs = certify_cutoffs(
        holdout_df, {"a": "a", "b": "b"}, Guarantee(0.1, rejection_cost=0)
    ).collect()
    true_rates = Counter()
    for row in cutoffs:
        true_rates[row.stratum] += 1 - row.cutoff / int(row.stratum)
        rejected = [
            good
            for stratum, good, *x in rows
            if stratum == row.stratum and x[row.rule == "b"] > row.cutoff
        ]
        assert (row.good_rejected, row.bad_rejected) == (
            rejected.count(True),
            rejected.count(False),
        )
    assert (
        len(true_rates) == 30
        and 0.01 < min(true_rates.values())
        and max(true_rates.values()) <= 0.1
    )


def test_cutoffs_are_per_language_and_pooled_for_rare_languages(spark):
    def make_text(seed, num_symbols):
        return generate_text(seed, 60).replace(" ", "# ", num_symbols)

    rows = [(n, make_text(n, 0 if n < 200 else 20), "plain") for n in range(220)]
    rows += [
        (n, make_text(n, 20 if n < 1200 else 55), "markup") for n in range(1000, 1220)
    ]
    rows += [
        (n, make_text(n, 0 if n < 2200 else 20), [None, "rare"][n % 2])
        for n in range(2000, 2220)
    ]
    labels = [(n, int(n % 1000 < 200)) for n, *_ in rows] + [
        (0, 1),
        (1, 0),
        (2, None),
        (None, 0),
        (9999, 0),
    ]
    unlabelled = [
        (5000, make_text(1, 20), "markup"),
        (5001, make_text(1, 20), "plain"),
        (5002, make_text(1, 20), "unseen"),
    ]

    filtered_df = drop_low_quality(
        create_documents_df(spark, rows + unlabelled),
        table(spark, labels, LABEL_SCHEMA),
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n, *_ in rows if n % 1000 < 200
    ] + [5000]
    assert_columns_preserved(filtered_df)


def test_only_base_rule_applies_with_insufficient_labels(spark):
    rows = with_edge_case_rows(
        [
            generate_text(1, 50),
            generate_text(1, 49),
            generate_text(2, 60).replace(" ", "### "),
        ]
    )
    docs_df = create_documents_df(spark, rows)
    labels_df = table(spark, [(0, 1), (2, 0)], LABEL_SCHEMA)
    assert sort_rows(
        drop_low_quality(docs_df, labels_df).select("doc_id").collect()
    ) == [(0,), (0,), (2,), (None,)]
    assert {
        (row.allowed, row.cutoff)
        for row in compute_quality_cutoffs(with_signals(docs_df), labels_df).collect()
    } == {(-1, None)}


def test_sample_verdicts_match_brute_force_and_labels(spark):
    verdicts = {
        row.doc_id: row
        for row in quality_verdicts(spark, get_sample_data_dir()).collect()
    }
    for doc in read_table(spark, get_sample_data_dir(), "documents").collect():
        num_words, *_, num_repeated_words = signals = reference_signals(doc.text)
        assert verdicts[doc.doc_id][1:7] == (
            *signals,
            num_words < 50 or 2 * num_repeated_words > num_words,
        )
    labelled = [
        (row.quality, verdicts[row.doc_id])
        for row in read_table(spark, get_sample_data_dir(), "labels").collect()
    ]
    assert not any(row.kept for row in verdicts.values() if row.base_failed)
    assert (
        np.mean(
            [row.kept == quality for quality, row in labelled if not row.base_failed]
        )
        > 0.99
    )
