"""Calibrate filter cutoffs with a statistical bound on the false rejection rate in every stratum.

See Angelopoulos et al., "Learn then Test" (2021). If a cutoff rejects ``k`` of ``n`` labelled good documents, the
exact binomial (Clopper-Pearson) interval gives an upper bound on its true rate. Rejections are monotonic in the
cutoff, so one test per rule and stratum certifies all looser cutoffs, and a Bonferroni correction covers all tests.
The guarantee holds for any choice among the certified cutoffs. Nothing is fitted to the labelled documents
beforehand, so all of them serve as the holdout set.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillworks.llm.columns import let
from tillworks.operators.frames import with_columns, project, aggregate_by
from tillworks.sources.scratch import materialize

_STRATUM_COLUMNS = ["pooled", "stratum"]


@dataclass(frozen=True)
class Guarantee:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``max_false_rejection``.

    The bound holds jointly for all rules, provided that the labelled documents are a random sample.

    Attributes:
        min_labels: strata with fewer good labels are pooled, and the guarantee applies to the pool as a whole.
        rejection_cost: number of bad documents a cutoff must reject to offset one false rejection.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_labels: int = 150
    rejection_cost: float = 20.0

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "the false rejection must be between 0 and 1, and the confidence between 0.5 and 1"
            )


def certify_cutoffs(
    holdout_df: DataFrame, rules: Mapping[str, str], guarantee: Guarantee
) -> DataFrame:
    """Return one row per stratum and rule with the ``cutoff`` above which it rejects, or null if the rule is unused.

    ``holdout_df`` has ``stratum``, the boolean ``good`` and the columns the rules reference. Each rule is a SQL
    metric where higher is worse. The risk budget is split evenly across rules. A stratum with too few labels to
    certify that split uses only its highest-gain rules, or none if it can't certify even one.

    The remaining columns are supporting statistics: ``pooled``, ``good_labels``, the rule's ``risk`` budget, the
    ``allowed`` number of false rejections, ``good_rejected`` and ``bad_rejected``.
    """
    histogram_df = materialize(_histogram(holdout_df, rules, guarantee.min_labels))
    strata_df = aggregate_by(
        histogram_df, _STRATUM_COLUMNS, good_labels=f"sum(good) DIV {len(rules)}"
    ).filter("good_labels > 0")
    alpha = (1 - guarantee.confidence) / (max(strata_df.count(), 1) * len(rules))

    max_risk_sql = f"{guarantee.max_false_rejection}D"
    min_risk_sql = f"-expm1(ln({alpha}D) / good_labels)"
    budgets_df = with_columns(
        strata_df,
        affordable=f"least(floor({max_risk_sql} / {min_risk_sql}), {len(rules)})",
    )
    budgets_df = with_columns(
        budgets_df, risk=f"{max_risk_sql} / greatest(affordable, 1)"
    )
    budgets_df = materialize(
        with_columns(budgets_df, allowed=allowed_failures("good_labels", "risk", alpha))
    )

    candidates_df = with_columns(
        histogram_df,
        good_rejected="sum(good) OVER (PARTITION BY pooled, stratum, rule ORDER BY step DESC)",
        bad_rejected="sum(bad) OVER (PARTITION BY pooled, stratum, rule ORDER BY step DESC)",
        cutoff="(lowest + lead(highest) OVER (PARTITION BY pooled, stratum, rule ORDER BY step DESC)) / 2",
    )
    gain_sql = f"bad_rejected - {guarantee.rejection_cost}D * good_rejected"
    best_cutoffs_df = aggregate_by(
        candidates_df.join(budgets_df, _STRATUM_COLUMNS),
        [*budgets_df.columns, "rule"],
        choice=f"""max(struct({gain_sql} AS gain, cutoff, good_rejected, bad_rejected))
            FILTER (WHERE good_rejected <= allowed AND {gain_sql} > 0)""",
    )
    rank_sql = "row_number() OVER (PARTITION BY pooled, stratum ORDER BY choice.gain DESC NULLS LAST, rule)"
    selected_df = with_columns(
        best_cutoffs_df, choice=f"IF({rank_sql} <= affordable, choice, NULL)"
    )
    return selected_df.select(
        *_STRATUM_COLUMNS, "rule", "good_labels", "risk", "allowed", "choice.*"
    ).drop("gain")


def allowed_failures(trials: str, risk: str, alpha: float) -> str:
    """Build SQL for the maximum failure count that rejects a true rate of ``risk``, or -1 if no count does.

    This is the largest ``k`` with ``P(Binomial(trials, risk) <= k) <= alpha``. Terms are computed in log space.
    """
    merge_sql = f"""named_struct(
        'log_term', so_far.log_term + ln(({trials} - k) / (k + 1) * {risk} / (1 - {risk})),
        'total', total,
        'allowed', IF(total <= {alpha}D, k, so_far.allowed))"""
    return f"""aggregate(
        sequence(0L, floor({trials} * {risk})),
        named_struct('log_term', {trials} * log1p(-{risk}), 'total', 0D, 'allowed', -1L),
        (so_far, k) -> {let("total", "so_far.total + exp(so_far.log_term)", merge_sql)}).allowed"""


def _histogram(
    holdout_df: DataFrame, rules: Mapping[str, str], min_labels: int
) -> DataFrame:
    """Count good and bad documents per stratum, rule and 1% metric bin. Binning bounds the number of rows to sort."""
    metrics_sql = ", ".join(f"'{rule}', double({sql})" for rule, sql in rules.items())
    metrics_df = holdout_df.selectExpr(
        "stratum", "good", f"explode(map({metrics_sql})) AS (rule, value)"
    )
    bins_df = aggregate_by(
        metrics_df,
        ["stratum", "rule", "floor(100 * asinh(1000 * value)) AS step"],
        good="count_if(good)",
        bad="count_if(NOT good)",
        lowest="min(value)",
        highest="max(value)",
    )
    flagged_df = project(
        bins_df,
        "*",
        pooled=f"sum(good) OVER (PARTITION BY stratum, rule) < {min_labels}",
    )
    return aggregate_by(
        flagged_df,
        ["pooled", "IF(pooled, '', stratum) AS stratum", "rule", "step"],
        good="sum(good)",
        bad="sum(bad)",
        lowest="min(lowest)",
        highest="max(highest)",
    )
