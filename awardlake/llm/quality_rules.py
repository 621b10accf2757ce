"""Quality filters with statistically guaranteed cutoffs, using only DataFrame functions.

Each rule rejects a document whose metric exceeds a cutoff. Every combination of cutoffs from a
fixed grid is a hypothesis, tested per stratum on a labelled holdout set using an exact binomial
test with a Bonferroni correction over all combinations and strata (Angelopoulos et al., "Learn
then Test", 2021). Any combination that passes is valid, so each stratum uses the one that best
separates bad from good documents. The guarantee assumes that the holdout set is a random sample.

Null text is treated as empty. A null stratum is treated as a regular stratum, and a stratum with
too few labels to pass the test gets no cutoffs. Duplicate rows are each evaluated, but count once
in the holdout set. Extra columns are ignored, and empty input produces empty output. Long texts
are not truncated.
"""

from dataclasses import dataclass
from functools import reduce
from math import log, log1p, prod
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlake.functions.quoting import literal
from awardlake.llm.corpus import get_valid_labels
from awardlake.operators.groups import join_null_safe
from awardlake.operators.records import with_pushdown_barrier
from awardlake.sources.scratch import materialize_lookup_table, materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """Rejects a document if ``count / total`` exceeds a cutoff. ``ladder`` lists the candidates, loosest first."""

    name: str
    count: str
    total: str
    ladder: tuple[float, ...]

    @property
    def cutoff(self) -> str:
        return f"max_{self.name}"

    def exceeds(self, cutoff: Column | float) -> Column:
        return F.coalesce(F.col(self.count) > F.col(self.total) * cutoff, F.lit(False))


RULES = (
    Rule("symbol_share", "n_symbols", "word_chars", (0.3, 0.15, 0.08, 0.04, 0.02)),
    Rule("capital_share", "n_capitals", "word_chars", (0.8, 0.6, 0.4, 0.25, 0.15)),
    Rule("dup_line_share", "n_dup_lines", "n_lines", (0.8, 0.6, 0.45, 0.3, 0.2)),
    Rule("repeat_word_share", "n_repeat_words", "n_words", (0.45, 0.4, 0.3, 0.2, 0.1)),
)


def _sorted_windows() -> Column:
    """Return the word trigrams with their positions, sorted so that duplicates are adjacent."""
    num_trigrams = F.size("words") - 2
    shifted = [
        F.slice("words", start, num_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    ]
    return F.when(
        num_trigrams > 1,
        F.sort_array(
            F.arrays_zip(*shifted, F.sequence(F.lit(1), num_trigrams).alias("at"))
        ),
    )


def _count_repeated_words() -> Column:
    windows = F.col("windows")

    def equals_next(index: Column) -> Column:
        current = windows[index]
        following = windows[index + 1]
        return (
            (current.c == following.c)
            & (current.b == following.b)
            & (current.a == following.a)
        )

    def covered_positions(index: Column) -> Column:
        return F.array(
            *[
                windows[index + step].at + offset
                for step in range(2)
                for offset in range(3)
            ]
        )

    duplicate_indices = F.filter(F.sequence(F.lit(0), F.size(windows) - 2), equals_next)
    num_repeated = F.size(
        F.array_distinct(F.flatten(F.transform(duplicate_indices, covered_positions)))
    )
    return F.when(windows.isNotNull(), num_repeated).otherwise(0)


def compute_quality_metrics(
    documents: DataFrame, stratum_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``stratum``, the counts used by the rules, and ``base_failed``.

    A document fails the base rules, regardless of stratum, if it is too short or too repetitive.
    """
    df = documents.select(
        "doc_id",
        F.col(stratum_col).alias("stratum"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    df = with_pushdown_barrier(
        df, "words", f"regexp_extract_all(text, {literal(_WORD)}, 0)"
    )
    df = with_pushdown_barrier(
        df, "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD))
    )
    df = with_pushdown_barrier(df, "windows", _sorted_windows())
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    metrics = df.select(
        "doc_id",
        "stratum",
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def max_allowed_rejections(trials: Column, risk: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, risk) <= k) <= alpha, or -1 if there is none."""

    def make_state(log_pmf: Column, cdf: Column, max_k: Column) -> Column:
        return F.struct(
            log_pmf.alias("log_mass"),
            cdf.alias("tail"),
            max_k.cast("long").alias("most"),
        )

    def accumulate(acc: Column, k: Column) -> Column:
        cdf = acc.tail + F.exp(acc.log_mass)
        next_log_pmf = (
            acc.log_mass + F.log((trials - k) / (k + 1)) + log(risk / (1 - risk))
        )
        return make_state(
            next_log_pmf, cdf, F.when(cdf <= alpha, k).otherwise(acc.most)
        )

    initial_state = make_state(trials * log1p(-risk), F.lit(0.0), F.lit(-1))
    return F.aggregate(
        F.sequence(F.lit(0), F.floor(trials * risk)), initial_state, accumulate
    ).most


def _aggregate_holdout_counts(
    metrics: DataFrame, labels: DataFrame, label: str, rules: tuple[Rule, ...]
) -> DataFrame:
    """Count ``good`` and ``bad`` documents by stratum and the first cutoff step at which each rule rejects them."""

    def first_rejecting_step(rule: Rule) -> Column:
        steps = [
            F.when(rule.exceeds(cutoff), step)
            for step, cutoff in enumerate(rule.ladder, 1)
        ]
        return F.coalesce(*steps, F.lit(len(rule.ladder) + 1)).alias(rule.name)

    passed = (
        metrics.filter("NOT base_failed")
        .select("doc_id", "stratum", *map(first_rejecting_step, rules))
        .distinct()
    )
    grouped = passed.join(get_valid_labels(labels, label), "doc_id").groupBy(
        "stratum", *[rule.name for rule in rules]
    )
    return grouped.agg(
        F.count_if(F.col("label") == 1).alias("good"),
        F.count_if(F.col("label") == 0).alias("bad"),
    )


def select_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """Return each rule's cutoff (null if disabled) and the holdout counts per ``stratum``.

    With probability ``confidence``, jointly across all strata, the cutoffs reject at most a
    fraction ``risk`` of the good documents (``label`` 1) that pass the base rules.
    """
    holdout_counts = materialize(
        _aggregate_holdout_counts(metrics, labels, label, rules), "holdout"
    )
    strata = holdout_counts.groupBy("stratum").agg(F.sum("good").alias("holdout_good"))
    num_tests = prod(len(rule.ladder) + 1 for rule in rules) * max(strata.count(), 1)
    max_rejections = max_allowed_rejections(
        F.col("holdout_good"), risk, (1 - confidence) / num_tests
    )

    step_cols = [f"{rule.name}_step" for rule in rules]
    combinations = holdout_counts
    for rule, step_col in zip(rules, step_cols):
        combinations = combinations.withColumn(
            step_col, F.explode(F.sequence(F.lit(0), F.lit(len(rule.ladder))))
        )
    is_rejected = reduce(
        or_,
        [
            F.col(rule.name) <= F.col(step_col)
            for rule, step_col in zip(rules, step_cols)
        ],
    )
    rejection_counts = combinations.groupBy("stratum", *step_cols).agg(
        *[
            F.sum(F.when(is_rejected, F.col(count_col)).otherwise(0)).alias(
                f"{count_col}_rejected"
            )
            for count_col in ("good", "bad")
        ]
    )
    limits = materialize_lookup_table(
        strata.withColumn("tolerated", max_rejections), "strata"
    )
    feasible = join_null_safe(rejection_counts, limits, ["stratum"], "inner").filter(
        "good_rejected <= tolerated"
    )

    loss = F.col("good_rejected") - F.col("bad_rejected")
    sort_key = F.struct(
        loss,
        sum(map(F.col, step_cols)),
        *step_cols,
        "holdout_good",
        "good_rejected",
        "bad_rejected",
    )
    best = (
        feasible.groupBy("stratum")
        .agg(F.min(sort_key).alias("best"))
        .select("stratum", "best.*")
    )
    cutoffs = [
        F.get(F.lit(list(rule.ladder)), F.col(step_col) - 1).alias(rule.cutoff)
        for rule, step_col in zip(rules, step_cols)
    ]
    return best.select(
        "stratum", *cutoffs, "holdout_good", "good_rejected", "bad_rejected"
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Add a ``kept`` flag and ``broken_rules``, the names of the rules whose cutoff is exceeded."""
    joined = join_null_safe(
        metrics, materialize_lookup_table(cutoffs, "cutoffs"), ["stratum"], "left"
    )
    failed_rules = F.array_compact(
        F.array(
            *[F.when(rule.exceeds(F.col(rule.cutoff)), rule.name) for rule in rules]
        )
    )
    is_kept = ~F.col("base_failed") & (F.size(failed_rules) == 0)
    return joined.select(
        *metrics.columns, is_kept.alias("kept"), failed_rules.alias("broken_rules")
    )


def apply_quality_rules(
    documents: DataFrame, labels: DataFrame, stratum_col: str = "lang", **cutoff_options
) -> DataFrame:
    """Compute the metrics once, then select and apply cutoffs. ``cutoff_options`` are passed to ``select_cutoffs``."""
    metrics = materialize(compute_quality_metrics(documents, stratum_col), "measures")
    return apply_cutoffs(
        metrics,
        select_cutoffs(metrics, labels, **cutoff_options),
        cutoff_options.get("rules", RULES),
    )
