"""A linear-chain conditional random field (CRF) that labels each word of a text with its language.

See Lafferty, McCallum and Pereira, "Conditional random fields" (2001). Computation is vectorized
across all texts in a batch, one word position at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluiceway.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    mix_hashes,
)

_NUM_FEATURE_BUCKETS = 1 << 18
_NGRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (1, 2, 3, 4)
_NGRAM, _PREFIX, _SUFFIX, _LEXICON = range(4)
_LEXICON_MIN_COUNT = 3
_WORD_BATCH_SIZE = 1 << 14
_BLOCK_WORDS = 1 << 10

# Limits how much a single word can penalize a language, which also prevents underflow.
_MIN_LOG_EMISSION = -20.0
# Relative changes this small are single-precision rounding error.
_CONVERGENCE_TOLERANCE = 1e-5

_RUNS_PER_CHAIN = 6
_TRAINING_STEPS = 30
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 1.0
_REGULARIZATION_STRENGTH = 1.0


class Words(NamedTuple):
    """A batch of tokenized texts: split on whitespace, lowercased and stripped of non-letters."""

    spellings: pa.Array
    """Vocabulary of distinct words."""
    sequence: np.ndarray
    """Words of all texts in order, as indices into `spellings`."""
    lengths: np.ndarray
    """Number of words in each text."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.utf8_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        letters = pc.replace_substring_regex(encoded.dictionary, r"[^\p{L}\p{M}]+", "")
        normalized = pc.utf8_lower(letters).dictionary_encode()
        sequence = normalized.indices.to_numpy()[encoded.indices.to_numpy()]
        has_letter = np.asarray(
            pc.match_substring_regex(normalized.dictionary, r"\p{L}"), bool
        )
        is_word = has_letter[sequence]
        lengths = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])
        return cls(normalized.dictionary, sequence[is_word], lengths)


@dataclass
class LanguageModel:
    """CRF parameters. Model size depends only on the number of languages and the lexicon."""

    languages: Sequence[str]
    lexicon: pa.Table
    """Each frequent `word` in the training data, with the `language` it occurs in most often."""
    weights: np.ndarray
    """Emission weights, indexed by feature hash bucket and language."""
    transitions: np.ndarray
    """Transition weights, indexed by the languages of the current and next word."""

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal language probabilities, conditioned on its full text."""
        scores = np.zeros((len(words.spellings), len(self.languages)), np.float32)
        for start in range(0, len(scores), _WORD_BATCH_SIZE):
            batch = slice(start, start + _WORD_BATCH_SIZE)
            scores[batch] = self._scores(
                _extract_features(words.spellings[batch], self.lexicon)
            )
        emissions = _compute_emissions(scores)[words.sequence]
        return compute_blockwise_marginals(
            emissions, words.lengths, np.exp(self.transitions), _BLOCK_WORDS
        )

    def _scores(self, features: "_Features") -> np.ndarray:
        return _sum_by_group(features.word, self.weights, features.slot, features.words)


def fit(runs: Sequence[str], labels: Sequence[str]) -> LanguageModel:
    """Train a model on short monolingual runs of words, which must be in random order.

    Consecutive runs are concatenated into chains to simulate code-switched text with a known label
    for every word. The L2-regularized conditional likelihood is maximized with AdaGrad.
    """
    languages, run_labels = np.unique(np.array(labels, object), return_inverse=True)
    n_languages = len(languages)
    words = Words.of(pa.array(runs, pa.string()))
    word_labels = np.repeat(run_labels, words.lengths)
    model = LanguageModel(
        languages.tolist(),
        _build_lexicon(words, word_labels, n_languages),
        np.zeros((_NUM_FEATURE_BUCKETS, n_languages), np.float32),
        np.zeros((n_languages, n_languages), np.float32),
    )
    if not len(word_labels):
        return model

    chain_lengths = np.add.reduceat(
        words.lengths, np.arange(0, len(runs), _RUNS_PER_CHAIN)
    )
    transition_starts = np.flatnonzero(np.diff(lengths_to_run_ids(chain_lengths)) == 0)
    observed_transitions = np.zeros((n_languages, n_languages))
    np.add.at(
        observed_transitions,
        (word_labels[transition_starts], word_labels[transition_starts + 1]),
        1,
    )
    features = _extract_features(words.spellings, model.lexicon)
    weight_accumulator = np.zeros_like(model.weights)
    transition_accumulator = np.zeros((n_languages, n_languages))
    for _ in range(_TRAINING_STEPS):
        emissions = _compute_emissions(model._scores(features))[words.sequence]
        errors, expected_transitions = forward_backward(
            emissions, chain_lengths, np.exp(model.transitions)
        )
        errors[np.arange(len(word_labels)), word_labels] -= 1
        word_gradient = _sum_by_group(
            words.sequence, errors, slice(None), features.words
        )
        weight_gradient = _sum_by_group(
            features.slot, word_gradient, features.word, _NUM_FEATURE_BUCKETS
        )
        _apply_adagrad_step(
            model.weights, weight_gradient, weight_accumulator, _LEARNING_RATE
        )
        _apply_adagrad_step(
            model.transitions,
            expected_transitions - observed_transitions,
            transition_accumulator,
            _TRANSITION_LEARNING_RATE,
        )
    return model


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals and expected transition counts for a batch of concatenated chains.

    Emission and transition potentials are in linear space, not log space. Rows are regrouped by
    position, longest chain first, so the chains active at each position form a contiguous slice.
    """
    active_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    starts = lengths_to_offsets(active_counts)
    chain_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = starts[concat_ranges(np.zeros_like(lengths), lengths)] + np.repeat(
        chain_ranks, lengths
    )
    potentials = np.empty_like(emissions)
    potentials[packed_indices] = emissions
    steps = list(
        zip(
            starts[:-2].tolist(),
            starts[1:-1].tolist(),
            active_counts[1:].tolist(),
            strict=True,
        )
    )
    ones = np.ones((len(transitions), 1), emissions.dtype)

    beliefs = potentials / (potentials @ ones)
    for prev_start, start, count in steps:
        forward = beliefs[start : start + count]
        forward *= beliefs[prev_start : prev_start + count] @ transitions
        forward /= forward @ ones

    transition_sums = np.zeros(transitions.shape)
    for prev_start, start, count in reversed(steps):
        forward = beliefs[prev_start : prev_start + count]
        next_potentials = potentials[start : start + count]
        backward = next_potentials @ transitions.T
        normalizer = (forward * backward) @ ones
        transition_sums += forward.T @ (next_potentials / normalizer)
        backward /= normalizer
        forward *= backward
        potentials[prev_start : prev_start + count] *= backward
    return beliefs[packed_indices], transition_sums * transitions


def compute_blockwise_marginals(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, block_size: int
) -> np.ndarray:
    """Compute `forward_backward` marginals in `block_size` steps per pass, for any chain length.

    Chains are split into blocks that are processed as one batch. Forward and backward messages are
    exchanged across block boundaries until they converge, usually on the second pass.
    """
    block_counts = -(-lengths // block_size)
    block_offsets = (
        concat_ranges(np.zeros_like(block_counts), block_counts) * block_size
    )
    block_lengths = np.minimum(
        np.repeat(lengths, block_counts) - block_offsets, block_size
    )
    boundaries = lengths_to_offsets(block_lengths)[:-1][block_offsets > 0]
    messages = np.ones((2, len(boundaries), len(transitions)))
    for _ in range(block_counts.max(initial=1)):
        (forward, backward), adjusted_emissions = messages, emissions.copy()
        adjusted_emissions[boundaries] *= forward
        adjusted_emissions[boundaries - 1] *= backward
        marginals, _ = forward_backward(adjusted_emissions, block_lengths, transitions)
        new_forward = (marginals[boundaries - 1] / backward) @ transitions
        new_messages = np.stack(
            [new_forward, (marginals[boundaries] / forward) @ transitions.T]
        )
        new_messages /= new_messages.sum(axis=2, keepdims=True)
        if np.allclose(new_messages, messages, rtol=_CONVERGENCE_TOLERANCE, atol=0):
            break
        messages = new_messages
    return marginals


class _Features(NamedTuple):
    """Sparse features as (word index, hash bucket) pairs, plus the number of words."""

    word: np.ndarray
    slot: np.ndarray
    words: int


def _extract_features(vocabulary: pa.Array, lexicon: pa.Table) -> _Features:
    """Extract hashed character n-gram, prefix, suffix and lexicon features for each word."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    code_points = np.frombuffer(
        "".join(vocabulary.to_pylist()).encode("utf-32-le"), "<u4"
    )
    word_ids = lengths_to_run_ids(lengths)
    ends = lengths_to_offsets(lengths)[1:]
    remaining_chars = ends[word_ids] - np.arange(len(code_points))
    lexicon_labels = lexicon["language"].take(
        pc.index_in(vocabulary, lexicon["word"].combine_chunks())
    )

    features = [
        (
            np.arange(len(lengths)),
            lexicon_labels.fill_null(-1).to_numpy().astype(np.uint64),
            _LEXICON,
        )
    ]
    ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
    for size in range(1, max(*_NGRAM_LENGTHS, *_AFFIX_LENGTHS) + 1):
        ngram_hashes = mix_hashes(ngram_hashes[:-1] + code_points[size - 1 :])
        if size in _NGRAM_LENGTHS:
            starts = np.flatnonzero(remaining_chars >= size)
            features.append((word_ids[starts], ngram_hashes[starts], _NGRAM))
        if size in _AFFIX_LENGTHS:
            eligible_ids = np.flatnonzero(lengths >= size)
            features.append(
                (
                    eligible_ids,
                    ngram_hashes[ends[eligible_ids] - lengths[eligible_ids]],
                    _PREFIX,
                )
            )
            features.append(
                (eligible_ids, ngram_hashes[ends[eligible_ids] - size], _SUFFIX)
            )
    buckets = np.concatenate(
        [(hashes * 4 + kind) % _NUM_FEATURE_BUCKETS for _, hashes, kind in features]
    )
    feature_word_ids = np.concatenate([ids for ids, _, _ in features])
    return _Features(feature_word_ids, buckets.view(np.int64), len(lengths))


def _build_lexicon(words: Words, word_labels: np.ndarray, n_languages: int) -> pa.Table:
    counts = np.zeros((len(words.spellings), max(n_languages, 1)), np.int64)
    np.add.at(counts, (words.sequence, word_labels), 1)
    frequent_ids = np.flatnonzero(counts.max(axis=1) >= _LEXICON_MIN_COUNT)
    language = counts[frequent_ids].argmax(axis=1)
    return pa.table({"word": words.spellings.take(frequent_ids), "language": language})


def _sum_by_group(
    group_ids: np.ndarray, matrix: np.ndarray, rows, n_groups: int
) -> np.ndarray:
    """Sum the selected `rows` of `matrix` into `n_groups` groups."""
    sums = [
        np.bincount(group_ids, column[rows], n_groups)
        for column in np.ascontiguousarray(matrix.T)
    ]
    return np.column_stack(sums).astype(np.float32)


def _compute_emissions(scores: np.ndarray) -> np.ndarray:
    return np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), _MIN_LOG_EMISSION)
    )


def _apply_adagrad_step(
    params: np.ndarray,
    gradient: np.ndarray,
    accumulator: np.ndarray,
    learning_rate: float,
) -> None:
    gradient = gradient + _REGULARIZATION_STRENGTH * params
    accumulator += gradient**2
    params -= learning_rate * gradient / np.sqrt(accumulator + 1)
