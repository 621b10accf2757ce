import random
import re
from collections import Counter
from fractions import Fraction
from itertools import product
from math import comb

from pyspark.sql import functions as F

from awardlake.llm import queries
from awardlake.llm.quality_rules import (
    Rule,
    apply_cutoffs,
    apply_quality_rules,
    compute_quality_metrics,
    select_cutoffs,
    max_allowed_rejections,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    get_physical_plan,
    generate_text,
    table,
)

SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"
COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    def split_words(segment: str) -> list[str]:
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text := text or "")
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "c\n", "# ", "\t", "🙂"], k=size))
        for size in range(80)
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                "a a a",
                "a a a a",
                generate_text(1, 100_000),
            ]
        ),
        (None, "x"),
        (4, "one"),
    ]
    documents_df = table(spark, rows).withColumns(
        {"lang": F.lit("en"), "words": F.lit(1), "n_words": F.lit("x")}
    )
    metrics_df = compute_quality_metrics(documents_df)
    assert to_sorted_tuples(metrics_df.select(*COLUMNS)) == to_sorted_tuples(
        reference_quality_metrics(*row) for row in rows
    )
    assert "Python" not in get_physical_plan(metrics_df)


def test_max_allowed_rejections_matches_exact_binomial_bound(spark):
    def compute_exact_bound(trials: int) -> int:
        cdf, risk = Fraction(0), Fraction(1, 20)
        for k in range(trials + 1):
            cdf += comb(trials, k) * risk**k * (1 - risk) ** (trials - k)
            if cdf > Fraction(1, 1000):
                return k - 1

    sizes = [0, 1, 134, 135, 300, 2000]
    result = table(spark, [(size,) for size in sizes], "n long").select(
        "n", max_allowed_rejections(F.col("n"), 0.05, 1e-3)
    )
    assert dict(result.collect()) == {size: compute_exact_bound(size) for size in sizes}


def test_selects_only_cutoffs_validated_on_each_stratum_holdout(spark):
    def generate_noisy_text(seed: int) -> str:
        return generate_text(seed, 60).replace(" ", "## ")

    rows, labels = [], []
    # In "code", a tenth of the documents are labelled good but look like bad ones; "rare" has too few labels.
    for lang, size in (("en", 400), (None, 400), ("code", 400), ("rare", 40)):
        for index in range(size):
            is_bad, doc_id = index % 5 == 0, len(rows)
            is_noisy = is_bad or (lang == "code" and index % 10 == 1)
            rows.append(
                (
                    doc_id,
                    (
                        generate_noisy_text(doc_id)
                        if is_noisy
                        else generate_text(doc_id, 60)
                    ),
                    lang,
                )
            )
            labels.append((doc_id, int(not is_bad)))
    labels += [(None, 1), (1, None), (1, 1)]

    metrics_df = compute_quality_metrics(table(spark, rows, SCHEMA))
    cutoffs_df = select_cutoffs(metrics_df, table(spark, labels, LABELS_SCHEMA))
    cutoffs_by_stratum = {
        row.stratum: (row.max_symbol_share, row.good_rejected, row.bad_rejected)
        for row in cutoffs_df.collect()
    }
    assert cutoffs_by_stratum == {
        "en": (0.15, 0, 80),
        None: (0.15, 0, 80),
        "code": (None, 0, 0),
    }
    rejected_counts_df = (
        apply_cutoffs(metrics_df, cutoffs_df)
        .filter("NOT kept")
        .groupBy("stratum", "broken_rules")
        .count()
    )
    assert to_sorted_tuples(rejected_counts_df) == to_sorted_tuples(
        [("en", ["symbol_share"], 80), (None, ["symbol_share"], 80)]
    )


def test_cutoffs_match_exhaustive_grid_search(spark):
    rules = (Rule("a", "n_a", "n", (0.8, 0.6, 0.4)), Rule("b", "n_b", "n", (0.9, 0.5)))
    rng = random.Random(2)
    rows = []
    for doc_id in range(1500):
        stratum, label = doc_id % 3, int(rng.random() < 0.6)
        counts = [int(rng.gauss(25 + 8 * stratum if label else 60, 14)) for _ in rules]
        rows.append((doc_id, stratum, False, 100, *counts, label))

    def find_best_cutoffs(stratum: int) -> tuple:
        stratum_rows = [row for row in rows if row[1] == stratum]
        valid_candidates = []
        n_good = sum(row[-1] for row in stratum_rows)
        for levels in product(*[range(len(rule.ladder) + 1) for rule in rules]):
            cutoffs = [
                (None, *rule.ladder)[level] for rule, level in zip(rules, levels)
            ]
            rejected_labels = [
                row[-1]
                for row in stratum_rows
                if any(
                    cutoff and count > 100 * cutoff
                    for count, cutoff in zip(row[4:6], cutoffs)
                )
            ]
            if sum(
                comb(n_good, k) * 0.1**k * 0.9 ** (n_good - k)
                for k in range(sum(rejected_labels) + 1)
            ) <= 0.05 / (12 * 3):
                candidate = (
                    stratum,
                    *cutoffs,
                    n_good,
                    rejected_labels.count(1),
                    rejected_labels.count(0),
                )
                valid_candidates.append(
                    (
                        rejected_labels.count(1) - rejected_labels.count(0),
                        sum(levels),
                        levels,
                        candidate,
                    )
                )
        return min(valid_candidates)[-1]

    metrics_df = table(
        spark,
        rows,
        "doc_id long, stratum int, base_failed boolean, n int, n_a int, n_b int, quality int",
    )
    cutoffs_df = select_cutoffs(
        metrics_df, metrics_df.select("doc_id", "quality"), risk=0.1, rules=rules
    )
    assert to_sorted_tuples(cutoffs_df) == to_sorted_tuples(
        map(find_best_cutoffs, range(3))
    )
    assert len({find_best_cutoffs(stratum)[1:3] for stratum in range(3)}) > 1


def test_empty_documents_and_labels_return_no_rows(spark):
    assert (
        apply_quality_rules(
            table(spark, [], SCHEMA), table(spark, [], LABELS_SCHEMA)
        ).collect()
        == []
    )


def test_verdicts_query_measures_full_texts_and_rejects_base_rule_failures(
    spark, data_dir
):
    documents = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    verdicts = queries.quality_rule_verdicts(spark, data_dir).collect()
    assert to_sorted_tuples(
        row[: len(COLUMNS)] for row in verdicts
    ) == to_sorted_tuples(reference_quality_metrics(*row) for row in documents)
    assert not any(row.kept and row.base_failed for row in verdicts)
