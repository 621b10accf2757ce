"""Toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

Features include match densities for a predefined and a learned lexicon, the proximity of matches
to a second-person pronoun, and rates of capitalization, punctuation and obfuscated spellings. The
learned lexicon lets the classifier work in any language with labelled data.

Training uses cross-fitting to avoid label leakage: a row's features use the lexicon learned from
the other folds, and calibration uses out-of-fold predictions.

Null text is scored as an empty string. Null labels are ignored; with no labels, every score is 0.
Rows are scored independently and without truncation. An output column overwrites an existing
column of the same name. Empty input produces no rows when scoring, and an uninformative model
when training.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from awardlake.llm.batches import (
    TokenizedTexts,
    to_matrix,
    to_object_array,
    to_list_array,
    map_slices,
    sliced_udf,
    split_words,
)
from awardlake.llm.corpus import row_struct, sample_training_data, sanitize_text
from awardlake.llm.learners import BoostedTrees, Isotonic
from awardlake.sources.scratch import materialize

# Common English insults, and second-person pronouns in English, German, French and Spanish.
INSULTS = (
    "asshole bastard bitch cretin disgusting dumb fool fuck idiot imbecile jerk loser moron pathetic "
    "scum shit stupid trash ugly worthless"
).split()
SECOND_PERSON = (
    "you your yours yourself youre u ur du dich dir dein deine ihr euch tu toi te ton ta vous votre "
    "tú ti usted ustedes vosotros"
).split()
_SECOND_PERSON_ARRAY = pa.array(SECOND_PERSON)

NUM_FOLDS = 5
_STEM_LENGTHS = (4, 5, 6, 7)
# Lexicon matches are counted at each strength threshold. Terms below the lowest are dropped.
_STRENGTH_THRESHOLDS = (0.2, 0.55, 0.8)
_PROXIMITY_WINDOW = 4

_EDGE_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”„‘’¡¿…"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_NOT_LETTER = re.compile(r"[\W\d_]+")
_REPEATED_CHARS = re.compile(r"(.)\1{2,}")
_MAYBE_OBFUSCATED = "|".join(
    [r"[^a-zß-öø-ÿ]", *(letter * 3 for letter in ascii_lowercase)]
)


@lru_cache(maxsize=100_000)
def _deobfuscate_word(core: str) -> tuple[str, bool]:
    """Return the normalized word and whether it was obfuscated, as in ``1d!ot`` or ``fooool``."""
    core = re.sub("['’-]", "", unicodedata.normalize("NFKC", core))
    if not any(map(str.isalpha, core)):
        return "", False
    word = _REPEATED_CHARS.sub(
        r"\1", _NOT_LETTER.sub("", core.translate(_LEETSPEAK_TABLE))
    )
    return word, word != core


def _normalize_tokens(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase each token, strip surrounding punctuation and apply ``_deobfuscate_word``."""
    stripped = pc.utf8_trim(pc.utf8_lower(tokens), _EDGE_PUNCTUATION)
    is_candidate = pc.match_substring_regex(stripped, _MAYBE_OBFUSCATED)
    deobfuscated = list(
        map(_deobfuscate_word, to_object_array(stripped.filter(is_candidate)))
    )
    is_obfuscated = np.zeros(len(tokens), bool)
    is_obfuscated[to_object_array(is_candidate)] = [flag for _, flag in deobfuscated]
    replacements = pa.array([word for word, _ in deobfuscated], stripped.type)
    return pc.replace_with_mask(stripped, is_candidate, replacements), is_obfuscated


def _terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield lexicon lookup keys: the words themselves, then their stems of each length, prefixed with that length."""
    yield words
    for length in _STEM_LENGTHS:
        yield pc.binary_replace_slice(
            pc.utf8_slice_codeunits(words, 0, length), 0, 0, str(length)
        )


class Lexicon(NamedTuple):
    """Words and stems with their ``strengths``: one column per held-out fold, then one fitted on all folds."""

    terms: pa.Array = pa.array([], pa.string())
    strengths: np.ndarray = np.zeros((0, NUM_FOLDS + 1))


class FeatureExtractor:
    """Extracts dense features from texts."""

    def __init__(self, insults: Iterable[str], lexicon: Lexicon = Lexicon()):
        self.insults = pa.array(insults, pa.string())
        self.terms = lexicon.terms
        self.strengths = np.pad(lexicon.strengths, ((0, 1), (0, 0))).astype(np.float32)

    def named(
        self, texts: pa.Array, folds: np.ndarray | None = None
    ) -> dict[str, np.ndarray]:
        """Return feature arrays by name, using each text's out-of-fold lexicon if ``folds`` is given."""
        words = split_words(texts)
        tokens, (normalized, is_obfuscated) = words.vocabulary, _normalize_tokens(
            words.vocabulary
        )

        def expand_to_words(values: pa.Array) -> np.ndarray:
            return to_object_array(values)[words.codes]

        term_indices = [
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
            for terms in _terms(normalized)
        ]
        token_strengths = self.strengths[term_indices].max(axis=0)
        word_strengths = token_strengths[
            words.codes, NUM_FOLDS if folds is None else folds[words.owners]
        ]
        is_insult, is_second_person = (
            expand_to_words(pc.is_in(normalized, word_list))
            for word_list in (self.insults, _SECOND_PERSON_ARRAY)
        )
        is_obfuscated = is_obfuscated[words.codes]
        word_lengths = expand_to_words(pc.utf8_length(tokens))

        hits = np.flatnonzero(np.maximum(is_insult, word_strengths))
        text_indices = words.owners[hits]
        weights = np.maximum(is_insult[hits], word_strengths[hits])
        distance = _distance_to_nearest(np.flatnonzero(is_second_person), hits, words)
        max_weight, proximity = np.zeros((2, len(texts)))
        np.maximum.at(max_weight, text_indices, weights)
        np.maximum.at(proximity, text_indices, 1 / np.maximum(distance, 1))

        def sum_over_words(values: np.ndarray) -> np.ndarray:
            return np.bincount(words.owners, values, len(texts))

        def sum_over_hits(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, values, len(texts))

        num_words = np.maximum(np.diff(words.bounds), 1)
        num_chars = np.maximum(sum_over_words(word_lengths), 1)
        counts = {
            "insults": sum_over_hits(is_insult[hits]),
            "weighted_hits": sum_over_hits(weights**2),
            **{
                f"hits_from_{threshold}": sum_over_hits(weights >= threshold)
                for threshold in _STRENGTH_THRESHOLDS
            },
        }
        return {
            **{f"{name}_density": count / num_words for name, count in counts.items()},
            **counts,
            "strongest_hit": max_weight,
            "nearness_to_you": proximity,
            "hits_near_you": sum_over_hits(distance <= _PROXIMITY_WINDOW),
            "you_density": sum_over_words(is_second_person) / num_words,
            "capital_word_rate": sum_over_words(
                expand_to_words(pc.utf8_is_upper(tokens))
            )
            / num_words,
            "punctuation_share": sum_over_words(
                word_lengths - expand_to_words(pc.utf8_length(normalized))
            )
            / num_chars,
            "exclamation_rate": sum_over_words(
                expand_to_words(pc.count_substring(tokens, "!"))
            )
            / num_words,
            "disguise_rate": sum_over_words(is_obfuscated) / num_words,
            "disguised_hits": sum_over_hits(is_obfuscated[hits]),
            "log_length": np.log(num_words),
        }

    def of(self, texts: pa.Array, folds: np.ndarray | None = None) -> np.ndarray:
        return np.column_stack(list(self.named(texts, folds).values()))


def _distance_to_nearest(
    targets: np.ndarray, positions: np.ndarray, words: TokenizedTexts
) -> np.ndarray:
    """Return the distance in words from each position to the nearest target in the same text, or infinity if none."""
    distance = np.full(len(positions), np.inf)
    for offset in (-1, 0) if len(targets) else ():
        target = targets[
            np.clip(np.searchsorted(targets, positions) + offset, 0, len(targets) - 1)
        ]
        is_same_text = words.owners[target] == words.owners[positions]
        distance = np.minimum(
            distance, np.where(is_same_text, np.abs(target - positions), np.inf)
        )
    return distance


def _term_strength(toxic_count: Column, doc_count: Column, base_rate: float) -> Column:
    """Return the Wilson lower bound of a term's toxic rate, rescaled from [base_rate, 1] to [0, 1] and clipped at 0."""
    std_dev = F.sqrt(
        toxic_count * (doc_count - toxic_count) / F.greatest(doc_count, F.lit(1)) + 1
    )
    lower_bound = (toxic_count + 2 - 2 * std_dev) / (doc_count + 4)
    return F.greatest((lower_bound - base_rate) / (1 - base_rate), F.lit(0.0))


def fit_lexicon(sample: DataFrame) -> Lexicon:
    """Learn the words and stems associated with toxic texts in the labelled sample.

    A term must occur in at least two toxic texts, so the sample size bounds the lexicon size.
    """
    count_cols = [
        f"{label}_in_{fold}"
        for fold in range(NUM_FOLDS)
        for label in ("clean", "toxic")
    ]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["text"])
            col_indices = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
            for terms in map(
                pc.dictionary_encode, _terms(_normalize_tokens(words.vocabulary)[0])
            ):
                num_terms = len(terms.dictionary)
                pairs = np.sort(
                    words.owners * num_terms + terms.indices.to_numpy()[words.codes]
                )
                text_indices, term_indices = np.divmod(
                    pairs[np.diff(pairs, prepend=-1) > 0], max(num_terms, 1)
                )
                counts = np.bincount(
                    col_indices[text_indices] * num_terms + term_indices,
                    minlength=len(count_cols) * num_terms,
                )
                yield pa.record_batch(
                    [terms.dictionary, *counts.reshape(len(count_cols), num_terms)],
                    ["term", *count_cols],
                )

    def out_of_fold_strength(held_out_fold: int) -> Column:
        train_counts = [
            F.sum(name)
            for index, name in enumerate(count_cols)
            if index // 2 != held_out_fold
        ]
        strength = _term_strength(sum(train_counts[1::2]), sum(train_counts), base_rate)
        return F.when(strength >= _STRENGTH_THRESHOLDS[0], strength).otherwise(0.0)

    base_rate = (
        sample.agg((F.sum("label") + 0.5) / (F.count("*") + 1)).first()[0] or 0.5
    )
    schema = ", ".join(["term string", *(f"{name} long" for name in count_cols)])
    counts_by_term = (
        map_slices(sample, count_terms, schema)
        .filter(F.col("term").rlike(r"\p{L}"))
        .groupBy("term")
    )
    terms = counts_by_term.agg(
        F.array(*map(out_of_fold_strength, range(NUM_FOLDS + 1))).alias("strengths")
    )
    toxic_terms = terms.filter(F.array_max("strengths") > 0).toArrow().sort_by("term")
    return Lexicon(
        toxic_terms["term"].combine_chunks(),
        to_matrix(toxic_terms["strengths"], NUM_FOLDS + 1),
    )


@dataclass(frozen=True)
class ToxicityModel:
    features: FeatureExtractor
    ensembles: list[BoostedTrees]
    calibration: Isotonic

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = self.features.of(texts)
        return self.calibration(
            np.mean([trees.logits(features) for trees in self.ensembles], axis=0)
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    insults: Iterable[str] = INSULTS,
    max_rows: int = 20_000,
) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled documents, collecting their features but not their text to the driver."""
    sample = sample_training_data(documents, labels, label_col, max_rows)
    sample = materialize(
        sample.withColumn("fold", F.pmod("key", F.lit(NUM_FOLDS))), "toxicity-sample"
    )
    extractor = FeatureExtractor(insults, fit_lexicon(sample))
    broadcast_extractor = documents.sparkSession.sparkContext.broadcast(extractor)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_features = broadcast_extractor.value.of(
                batch["text"], batch["fold"].to_numpy()
            )
            yield batch.select(["key", "fold", "label"]).append_column(
                "features", to_list_array(batch_features)
            )

    features_df = map_slices(
        sample,
        extract_features,
        "key long, fold long, label int, features array<double>",
    )
    table = features_df.toArrow().sort_by("key")
    features = to_matrix(table["features"], len(extractor.named(pa.array([""]))))
    folds = table["fold"].to_numpy()
    targets = table["label"].to_numpy()
    ensembles = []
    out_of_fold_logits = np.zeros(len(features))
    for fold in range(NUM_FOLDS):
        ensembles.append(
            BoostedTrees.fit(features[folds != fold], targets[folds != fold])
        )
        out_of_fold_logits[folds == fold] = ensembles[-1].logits(
            features[folds == fold]
        )
    return ToxicityModel(
        extractor, ensembles, Isotonic.fit(out_of_fold_logits, targets)
    )


def with_toxicity_score(
    documents: DataFrame,
    model: ToxicityModel,
    output_col: str = "toxicity",
    text_col: str = "text",
) -> DataFrame:
    """Add a column with the probability that each text is toxic."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    score_udf = sliced_udf(
        documents.sparkSession,
        lambda texts: pa.array(broadcast_model.value.scores(texts)),
        "double",
    )
    return documents.withColumn(output_col, score_udf(sanitize_text(text_col)))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, with their original columns."""
    df = documents.select(
        F.col(text_col).alias("text"), row_struct(documents).alias("row")
    )
    return (
        with_toxicity_score(df, model)
        .filter(F.col("toxicity") < threshold)
        .select("row.*")
    )
