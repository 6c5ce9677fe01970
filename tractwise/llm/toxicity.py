"""A toxicity classifier regularized to avoid bias against texts that mention identity groups.

The model is a logistic regression on binary word, word stem and bigram features. Abusive text
often names its target, so a naive fit learns that the identity term itself is toxic. To counter
this, each labelled sentence with an identity term is paired with a counterfactual that swaps the
term, and the squared difference of their logits is added to the loss (counterfactual logit
pairing; Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019).
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.arrays import (
    find_run_offsets,
    to_list_array,
    offsets_to_segment_ids,
    mark_duplicates,
    segment_sums,
    to_struct_array,
)
from tractwise.llm.learning import sample_labelled_documents, minimize_lbfgs, sigmoid
from tractwise.llm.tables import temporary, expand_struct
from tractwise.llm.texts import Spans, Texts, apply_text_udf

# Neutral identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight", "heterosexual"),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "hispanic",
        "european",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "russian",
        "turkish",
        "german",
        "nigerian",
    ),
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)
STEM_BYTES = (4, 6)
MAX_CANDIDATES = 200_000
# Feature selection threshold for the G-test, corresponding to a p-value of about 0.001.
MIN_G_STATISTIC = 10.8


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sample size limits and regularization settings for training.

    At most ``max_documents`` labelled documents are read, without truncation. They supply at most
    ``max_features`` features and ``max_sentences`` sentences for counterfactual pairs. ``pairing``
    weights the mean squared logit difference of those pairs against the mean document loss.
    ``penalty`` is the L2 strength; features with a higher G statistic are penalized less.
    """

    max_documents: int = 20_000
    max_features: int = 4_000
    max_sentences: int = 20_000
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    pairing: float = 5.0
    penalty: float = 0.3
    steps: int = 150


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression: selected feature hashes, their weights and the intercept."""

    features: pd.Index
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is toxic, without a shuffle.

        Features are binary and cover the whole text, so length never dilutes abusive content.
        Null or empty texts are scored from the intercept alone. IDs are unused and may be null or
        duplicated. An existing ``score`` column is replaced.
        """
        return expand_struct(docs, apply_text_udf(self._score, "score double"))

    def _score(self, column: pa.Array) -> pa.Array:
        indices, offsets = _feature_indices(self.features, column)
        logits = self.intercept + segment_sums(self.weights[indices], offsets, float)
        return to_struct_array({"score": sigmoid(logits)})


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit the classifier on ``labels``, which has ``doc_id`` and ``label`` (1 for toxic).

    Features are counted and extracted in Spark; the driver collects feature indices and identity
    sentences rather than whole documents. Texts are deduplicated and null labels are ignored.
    Without labels, every text gets the same score, below 0.5.
    """
    with temporary(docs.sparkSession) as workspace:
        labelled_docs = sample_labelled_documents(docs, labels, training.max_documents)
        sample = workspace.store(labelled_docs.select("label", "text").distinct())
        features, feature_scales = _select_features(sample, training.max_features)
        indices_col = apply_text_udf(
            partial(_feature_index_lists, features), "array<int>"
        ).alias("present")
        examples = sample.select(
            F.xxhash64("text").alias("lot"), "label", indices_col
        ).toArrow()
        sentences = _collect_identity_sentences(sample, training)

    examples = examples.sort_by([("lot", "ascending"), ("label", "ascending")])
    index_lists = examples["present"].combine_chunks()
    counterfactuals = [
        swap_identity_terms(sentence, training.identity_terms) for sentence in sentences
    ]
    params = _fit_weights(
        _SparseBinaryMatrix(
            index_lists.flatten().to_numpy(),
            index_lists.offsets.to_numpy(),
            len(features),
        ),
        examples["label"].to_numpy(),
        *(
            _SparseBinaryMatrix(
                *_feature_indices(features, pa.array(texts, pa.string())), len(features)
            )
            for texts in (sentences, counterfactuals)
        ),
        feature_scales,
        training,
    )
    return ToxicityModel(features, params[1:], float(params[0]))


def swap_identity_terms(
    sentence: str, groups: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> str:
    """Replace each identity term with another from its group, chosen by the sentence's hash."""
    sentence_hash = zlib.crc32(sentence.encode())
    replacements = {
        term: group[
            (position + 1 + sentence_hash % max(len(group) - 1, 1)) % len(group)
        ]
        for group in groups
        for position, term in enumerate(group)
    }
    return re.sub(
        r"\w+", lambda match: replacements.get(match[0].lower(), match[0]), sentence
    )


class _SparseBinaryMatrix:
    """A binary matrix in CSR format, with one row per text and one column per feature."""

    def __init__(self, indices: np.ndarray, offsets: np.ndarray, num_features: int):
        self.present = indices
        self.bounds = offsets
        self.width = num_features
        self.rows = offsets_to_segment_ids(offsets)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights[self.present], self.bounds, float)

    def gradient(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(self.present, residuals[self.rows], self.width)


def _fit_weights(
    documents: _SparseBinaryMatrix,
    labels: np.ndarray,
    sentences: _SparseBinaryMatrix,
    counterfactuals: _SparseBinaryMatrix,
    feature_scales: np.ndarray,
    training: ToxicityTrainingConfig,
) -> np.ndarray:
    """Fit the intercept and weights. One empty, non-toxic pseudo-example handles empty input."""
    pairing_weight = training.pairing * len(labels) / max(len(sentences.bounds) - 1, 1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        intercept = params[0]
        weights = feature_scales * params[1:]
        logits = intercept + documents.times(weights)
        logit_diffs = sentences.times(weights) - counterfactuals.times(weights)
        loss = (
            np.logaddexp(0, logits).sum() - logits @ labels + np.logaddexp(0, intercept)
        )
        loss += (
            pairing_weight * logit_diffs @ logit_diffs
            + training.penalty / 2 * params @ params
        )
        residuals = sigmoid(logits) - labels
        pairing_grad = (
            2
            * pairing_weight
            * (sentences.gradient(logit_diffs) - counterfactuals.gradient(logit_diffs))
        )
        intercept_grad = residuals.sum() + sigmoid(intercept)
        gradient = np.append(
            intercept_grad,
            feature_scales * (documents.gradient(residuals) + pairing_grad),
        )
        return loss, gradient + training.penalty * params

    return np.append(1, feature_scales) * minimize_lbfgs(
        objective, 1 + documents.width, training.steps
    )


def _select_features(
    sample: DataFrame, max_features: int
) -> tuple[pd.Index, np.ndarray]:
    """Select the features that are overrepresented in toxic documents, using a G-test.

    Also returns each feature's regularization scale. A barely significant feature may be noise, so
    its weight is shrunk almost to zero, while a highly significant one is barely penalized.
    """
    toxic_counts = (
        sample.where("label = 1")
        .select(
            apply_text_udf(_extract_feature_lists, "array<bigint>").alias("features")
        )
        .select(F.explode("features").alias("feature"))
        .groupBy("feature")
        .count()
        .where("count > 1")
        .orderBy(F.desc("count"), "feature")
        .limit(MAX_CANDIDATES)
        .toArrow()
    )
    candidates = toxic_counts["feature"].to_numpy().view(np.uint64)
    toxic_freq = toxic_counts["count"].to_numpy()
    clean_counts = (
        sample.where("label = 0")
        .select(
            apply_text_udf(
                partial(_feature_index_lists, pd.Index(candidates)), "array<int>"
            ).alias("all")
        )
        .select(F.explode("all").alias("candidate"))
        .groupBy("candidate")
        .count()
        .toArrow()
    )
    clean_freq = np.zeros(len(candidates))
    clean_freq[clean_counts["candidate"].to_numpy()] = clean_counts["count"].to_numpy()
    num_toxic, num_clean = sample.agg(
        *(F.count_if(F.col("label") == label) for label in (1, 0))
    ).first()

    observed = np.array(
        [[toxic_freq, num_toxic - toxic_freq], [clean_freq, num_clean - clean_freq]]
    )
    expected = (
        observed.sum(axis=0)
        * observed.sum(axis=1, keepdims=True)
        / (num_toxic + num_clean or 1)
    )
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    g_statistics = 2 * (observed * np.log(ratios)).sum(axis=(0, 1)) * (ratios[0, 0] > 1)
    selected = np.argsort(-g_statistics, kind="stable")[:max_features]
    selected = selected[g_statistics[selected] >= MIN_G_STATISTIC]
    return pd.Index(candidates[selected]), np.sqrt(
        g_statistics[selected] / MIN_G_STATISTIC - 1
    )


def _collect_identity_sentences(
    sample: DataFrame, training: ToxicityTrainingConfig
) -> list[str]:
    """Collect labelled sentences with an identity term, in chunks of at most 500 characters."""
    terms = "|".join(
        re.escape(term) for group in training.identity_terms for term in group
    )
    sentences = apply_text_udf(
        partial(_extract_matching_sentences, rf"\b(?:{terms})\b"), "array<string>"
    )
    sampled_sentences = (
        sample.select(sentences.alias("sentences"))
        .select(F.explode("sentences").alias("sentence"))
        .orderBy(F.xxhash64("sentence"))
        .limit(training.max_sentences)
    )
    return [row.sentence for row in sampled_sentences.collect()]


def _extract_matching_sentences(pattern: str, column: pa.Array) -> pa.Array:
    regex = re.compile(pattern, re.IGNORECASE)
    matching_texts = pc.if_else(
        pc.match_substring_regex(column, pattern, ignore_case=True), column, ""
    )
    sentences = [
        list(filter(regex.search, re.findall(r"[^.!?\n]{1,500}\b", text or "")))
        for text in matching_texts.to_pylist()
    ]
    return pa.array(sentences, pa.list_(pa.string()))


def _extract_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words, stems and bigrams, and the text index of each."""
    texts = Texts.normalized(column)
    words = texts.words
    bigram_starts, bigram_hashes = words.windows((0, 1))
    hashes = [words.hashes, bigram_hashes]
    text_ids = [words.owners, words.owners[bigram_starts]]
    for size in STEM_BYTES:
        has_stem = words.ends - words.starts > size
        hashes.append(
            ~Spans(texts, words.starts[has_stem], words.starts[has_stem] + size).hashes
        )
        text_ids.append(words.owners[has_stem])
    return np.concatenate(hashes), np.concatenate(text_ids)


def _extract_feature_lists(column: pa.Array) -> pa.Array:
    hashes, text_ids = _extract_features(column)
    distinct = np.flatnonzero(~mark_duplicates(hashes, text_ids))
    order = distinct[np.argsort(text_ids[distinct], kind="stable")]
    return to_list_array(
        hashes[order], np.searchsorted(text_ids[order], np.arange(len(column) + 1))
    )


def _feature_indices(
    known: pd.Index, column: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in ``known`` of each text's distinct features, and the row offsets."""
    hashes, text_ids = _extract_features(column)
    indices = known.get_indexer(hashes)
    is_known = indices >= 0
    packed_keys = np.sort(text_ids[is_known] << 32 | indices[is_known])
    packed_keys = packed_keys[find_run_offsets(packed_keys)[:-1]]
    return packed_keys.astype(np.int32), np.searchsorted(
        packed_keys >> 32, np.arange(len(column) + 1)
    )


def _feature_index_lists(known: pd.Index, column: pa.Array) -> pa.Array:
    return to_list_array(*_feature_indices(known, column))
