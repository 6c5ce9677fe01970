"""Score document quality line by line with a linear-chain conditional random field (CRF).

Each line is labelled good or bad. The CRF (Lafferty, McCallum and Pereira, 2001) uses the features
of a line and its two neighbors, plus label transition scores. Forward-backward gives each line's
probability of being good, and the document score is their mean weighted by line length.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.arrays import (
    sizes_to_offsets,
    find_run_offsets,
    to_list_array,
    offsets_to_segment_ids,
    mark_duplicates,
    segment_sums,
    to_struct_array,
)
from tractwise.llm.learning import sample_labelled_documents, minimize_lbfgs, sigmoid
from tractwise.llm.tables import expand_struct
from tractwise.llm.texts import Texts, apply_text_udf

NUM_LINE_FEATURES = 20
# A bias term, then the feature weights for the current, previous and next line.
_NUM_WEIGHTS = 1 + 3 * NUM_LINE_FEATURES
_SENTENCE_END_BYTES = np.frombuffer(b".?\"')", np.uint8)


class LinearChainCRF:
    """Exact inference on a batch of binary label sequences, vectorized across sequences.

    A labelling's score is the sum of the ``emissions`` of its good lines (label 1), plus
    ``transitions[a, b]`` wherever label ``b`` follows label ``a``. Messages are log-odds, so they
    stay numerically stable for sequences of any length.
    """

    def __init__(self, offsets: np.ndarray):
        self.firsts = offsets[:-1]
        self.lasts = offsets[1:] - 1
        positions = (
            np.arange(offsets[-1]) - self.firsts[offsets_to_segment_ids(offsets)]
        )
        self.followers = np.flatnonzero(positions > 0)
        order = np.argsort(positions, kind="stable")
        self._steps = [
            order[a:b] for a, b in pairwise(find_run_offsets(positions[order])[1:])
        ]

    def messages(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each line's forward and backward log-odds. Only forward includes its own emission."""
        forward = emissions.copy()
        backward = np.zeros(len(emissions))
        for lines in self._steps:
            forward[lines] += _propagate_log_odds(forward[lines - 1], transitions)
        for lines in reversed(self._steps):
            backward[lines - 1] = _propagate_log_odds(
                backward[lines] + emissions[lines], transitions.T
            )
        return forward, backward

    def marginals(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return each line's marginal probability of being good."""
        return sigmoid(np.add(*self.messages(emissions, transitions)))

    def expectations(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log partition function, the marginals and the expected transition counts."""
        forward, backward = self.messages(emissions, transitions)
        left = forward[self.followers - 1]
        right = (backward + emissions)[self.followers]
        log_partition = (
            np.logaddexp(transitions[0, 0], left + transitions[1, 0]).sum()
            + np.logaddexp(0, forward[self.lasts]).sum()
        )
        pair_scores = np.stack([np.zeros(len(left)), right, left, left + right])
        pair_scores += transitions.reshape(4, 1)
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        expected_counts = (
            (pair_scores / pair_scores.sum(axis=0)).sum(axis=1).reshape(2, 2)
        )
        return log_partition, sigmoid(forward + backward), expected_counts

    def evidence(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute each line's emission score from its own features and those of its neighbors."""
        scores, prev_scores, next_scores = weights[1:].reshape(3, -1) @ features.T
        scores[self.followers] += prev_scores[self.followers - 1]
        scores[self.followers - 1] += next_scores[self.followers]
        return scores + weights[0]

    def gradient(self, features: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """Backpropagate a gradient with respect to the emission scores to the weights."""
        shifted = np.zeros((3, len(residuals)))
        shifted[0] = residuals
        shifted[1, self.followers - 1] = residuals[self.followers]
        shifted[2, self.followers] = residuals[self.followers - 1]
        return np.append(residuals.sum(), shifted @ features)


@dataclass(frozen=True)
class QualityModel:
    """The feature weights and transition scores of a fitted CRF."""

    weights: np.ndarray
    transitions: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a quality ``score`` from 0 to 1, and the per-line marginals as ``line_scores``.

        Scores depend only on the full text, so ids may be null or duplicated and no shuffle is
        needed. A null or blank text scores 0. Existing columns with these names are overwritten.
        """
        return expand_struct(
            docs, apply_text_udf(self._score, "score double, line_scores array<double>")
        )

    def _score(self, column: pa.Array) -> pa.Array:
        texts = Texts(column)
        features, lengths = _extract_line_features(texts)
        offsets = texts.lines.bounds
        crf = LinearChainCRF(offsets)
        marginals = crf.marginals(
            crf.evidence(features, self.weights), self.transitions
        )
        score = segment_sums(marginals * lengths, offsets, float) / np.maximum(
            segment_sums(lengths, offsets), 1
        )
        return to_struct_array(
            {
                "score": np.minimum(score, 1),
                "line_scores": to_list_array(marginals, offsets),
            }
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 50_000,
    penalty: float = 0.3,
    steps: int = 60,
) -> QualityModel:
    """Fit the CRF on a sample of at most ``max_documents`` documents and ``max_lines`` lines.

    ``labels`` has ``doc_id`` and a ``label`` that is 1 for good; null labels are ignored. Lines
    inherit their document's label, so labels never change within a document. To learn transitions,
    the training data is augmented with sequences spliced from different documents. With no labels,
    every line scores 0.5.
    """
    features = apply_text_udf(_extract_feature_lists, "array<array<float>>").alias(
        "lines"
    )
    lines = (
        sample_labelled_documents(docs, labels, max_documents)
        .select(F.xxhash64("lot", "text").alias("lot"), "label", features)
        .select("lot", "label", F.posexplode("lines").alias("position", "features"))
        .orderBy("lot", "position")
        .limit(max_lines)
        .toArrow()
    )
    if lines.num_rows == 0:
        return QualityModel(np.zeros(_NUM_WEIGHTS), np.zeros((2, 2)))
    flat_features = (
        lines["features"].combine_chunks().flatten().to_numpy().astype(float)
    )
    indices, offsets = _augment_with_splices(find_run_offsets(lines["lot"].to_numpy()))
    line_labels = lines["label"].to_numpy()[indices]
    return _fit_crf(
        flat_features.reshape(-1, NUM_LINE_FEATURES)[indices],
        line_labels,
        LinearChainCRF(offsets),
        penalty,
        steps,
    )


def _fit_crf(
    features: np.ndarray,
    line_labels: np.ndarray,
    crf: LinearChainCRF,
    penalty: float,
    steps: int,
) -> QualityModel:
    """Maximize the L2-regularized conditional log-likelihood of the labels."""
    transition_ids = 2 * line_labels[crf.followers - 1] + line_labels[crf.followers]
    observed_counts = np.bincount(transition_ids, minlength=4).reshape(2, 2)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = params[_NUM_WEIGHTS:].reshape(2, 2)
        emissions = crf.evidence(features, params[:_NUM_WEIGHTS])
        log_partition, marginals, expected_counts = crf.expectations(
            emissions, transitions
        )
        loss = (
            log_partition
            - emissions @ line_labels
            - (transitions * observed_counts).sum()
        )
        gradient = np.append(
            crf.gradient(features, marginals - line_labels),
            expected_counts - observed_counts,
        )
        return loss + penalty / 2 * params @ params, gradient + penalty * params

    params = minimize_lbfgs(objective, _NUM_WEIGHTS + 4, steps)
    return QualityModel(params[:_NUM_WEIGHTS], params[_NUM_WEIGHTS:].reshape(2, 2))


def _augment_with_splices(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return line indices and offsets for all documents, plus splices of three random excerpts each."""
    rng = np.random.default_rng(0)
    documents = [np.arange(start, stop) for start, stop in pairwise(offsets)]
    excerpts = [
        lines[rng.integers(len(lines)) :][: rng.integers(1, 5)] for lines in documents
    ]
    sequences = documents + [
        np.concatenate(excerpts[i : i + 3]) for i in range(0, len(excerpts), 3)
    ]
    return np.concatenate(sequences), sizes_to_offsets(
        [len(sequence) for sequence in sequences]
    )


def _propagate_log_odds(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the log-odds message that a line passes to the next line."""
    good_score = np.logaddexp(transitions[0, 1], log_odds + transitions[1, 1])
    return good_score - np.logaddexp(transitions[0, 0], log_odds + transitions[1, 0])


def _extract_feature_lists(column: pa.Array) -> pa.Array:
    texts = Texts(column)
    features, _ = _extract_line_features(texts)
    rows = to_list_array(
        features.astype(np.float32).ravel(),
        np.arange(len(features) + 1) * NUM_LINE_FEATURES,
    )
    return to_list_array(rows, texts.lines.bounds)


def _extract_line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's language-independent features and its non-whitespace character count."""
    words = texts.words
    lines = texts.lines
    offsets = texts.line_words
    counts = texts.count_characters(texts.line_bytes)
    n_chars = np.diff(texts.line_bytes) - counts["space"] - counts["continuation"]
    n_words = np.diff(offsets)
    line_ids = offsets_to_segment_ids(offsets)
    repeats_previous = np.zeros(len(line_ids), bool)
    repeats_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        line_ids[1:] == line_ids[:-1]
    )
    has_word = n_words > 0
    ends_sentence = np.zeros(len(has_word), bool)
    ends_sentence[has_word] = np.isin(
        texts.data[words.ends[offsets[1:][has_word] - 1] - 1], _SENTENCE_END_BYTES
    )

    per_character = 1 / np.maximum(n_chars, 1)
    per_word = 1 / np.maximum(n_words, 1)
    noise_ratios = [
        *(
            counts[kind] * per_character
            for kind in ("upper", "digit", "symbol", "other_mark")
        ),
        segment_sums(repeats_previous, offsets) * per_word,
    ]
    duplicate_word_ratio = (
        segment_sums(mark_duplicates(words.hashes, line_ids), offsets) * per_word
    )
    features = [
        *noise_ratios,
        *map(np.sqrt, noise_ratios),
        duplicate_word_ratio,
        duplicate_word_ratio**2,
        segment_sums(words.ends - words.starts <= 3, offsets) * per_word,
        counts["prose_mark"] * per_character,
        counts["wide"] * per_character,
        np.log1p(n_words) / 4,
        np.log1p(n_chars * per_word) / 2,
        ends_sentence,
        ~has_word,
        has_word & mark_duplicates(lines.hashes, lines.owners),
    ]
    return np.column_stack(features), n_chars
