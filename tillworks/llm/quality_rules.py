"""Quality rules whose cutoffs come from labelled documents, with a guarantee on false rejections per stratum.

Everything here runs as built-in functions. Cutoffs are a small table that can be kept and applied to later documents.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from tillworks.llm.columns import wrap_row, column, unwrap_row
from tillworks.llm.risk_control import Guarantee, certify_cutoffs
from tillworks.llm.text_signals import with_signals
from tillworks.operators.frames import with_columns, aggregate_by
from tillworks.operators.joins import BROADCAST_LIMIT_BYTES
from tillworks.sources.scratch import materialize

# Too short or mostly repetition. This needs no labels, and the guarantee is about the documents that pass it.
BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Each rule rejects the documents whose measure is above their stratum's cutoff.
RULES = {
    "many_symbols": "try_divide(n_symbols, n_words)",
    "long_words": "try_divide(word_chars, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_words)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
}

# What an id takes up in a broadcast hash table.
_BYTES_PER_ID = 128


def compute_quality_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: Guarantee = Guarantee(),
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """The cutoff of each rule and stratum, with the evidence for it, from documents that have their signals.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Null labels, labels that contradict each
    other and labels of absent documents are ignored, and repeated rows count once. A null stratum equals the empty
    one. Too few labels, or none, give no cutoffs.
    """
    given = aggregate_by(
        labels, ["doc_id"], lowest="min(int(quality))", highest="max(int(quality))"
    )
    verdicts = with_columns(given.filter("lowest = highest"), good="lowest > 0")
    passing = (
        _with_measures(measured, stratum, rules).filter("NOT base_failed").drop("row")
    )
    holdout = passing.join(verdicts, "doc_id").distinct()
    return materialize(
        certify_cutoffs(
            holdout, {rule: f"measures.`{rule}`" for rule in rules}, guarantee
        )
    )


def apply_quality_rules(
    measured: DataFrame,
    cutoffs: DataFrame,
    stratum: str = "lang",
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept`` to documents that have their signals.

    A stratum without cutoffs of its own gets those of the pool; if there are none, only the base rule rejects. All
    rows come out, also those with a null or repeated id, with all columns of other names.
    """
    of_pool = dict(
        map(tuple, cutoffs.filter("pooled").select("rule", "cutoff").collect())
    )
    own = aggregate_by(
        cutoffs.filter("NOT pooled"),
        ["stratum"],
        own="map_from_entries(collect_list((rule, cutoff)))",
    )

    def failure(rule: str) -> Column:
        cutoff = when(isnotnull("own"), col("own")[rule]).otherwise(of_pool.get(rule))
        return when(col("measures")[rule] > cutoff, rule)

    judged = _with_measures(measured, stratum, rules).join(
        materialize(own), "stratum", "left"
    )
    judged = judged.withColumn(
        "failed_rules", array_compact(array(*map(failure, rules)))
    )
    return unwrap_row(
        judged,
        "base_failed",
        "failed_rules",
        kept="NOT base_failed AND size(failed_rules) = 0",
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: Guarantee = Guarantee(),
) -> DataFrame:
    """The documents that pass the rules which their labels certify, with exactly the columns they came with.

    The texts are read twice and neither shuffled nor stored. If the labelled ids are few enough to be broadcast, the
    first pass measures only their documents.
    """
    rows = labelled = wrap_row(
        docs, doc_id="doc_id", text="text", stratum=column(stratum)
    )
    if labels.count() * _BYTES_PER_ID <= BROADCAST_LIMIT_BYTES:
        labelled = rows.join(broadcast(labels.select("doc_id")), "doc_id", "left_semi")
    cutoffs = compute_quality_cutoffs(
        with_signals(labelled.drop("row")), labels, "stratum", guarantee
    )
    return unwrap_row(
        apply_quality_rules(with_signals(rows).drop("text"), cutoffs, "stratum").filter(
            "kept"
        )
    )


def _with_measures(
    measured: DataFrame, stratum: str, rules: Mapping[str, str]
) -> DataFrame:
    return wrap_row(
        measured,
        doc_id="doc_id",
        stratum=coalesce(column(stratum).cast("string"), lit("")),
        base_failed=BASE_RULE,
        measures=struct(
            *(expr(sql).cast("double").alias(rule) for rule, sql in rules.items())
        ),
    )
