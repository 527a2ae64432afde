"""Language identification for multilingual documents, with per-language proportions.

Each language is modelled as a distribution over the hashed character n-grams of words, and each
document as a mixture in which every word comes from one language. Expectation-maximisation (EM)
estimates the proportions. A language is added to a document's set only if it improves the
likelihood by more than a penalty (based on Lui, Lau and Baldwin, 2014).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.batches import (
    SLICE_BYTES,
    code_points,
    map_texts,
    sizes_to_offsets,
    offsets_to_parent_indices,
    slice_batches,
    split_words,
    sanitize_text,
)
from cohortmill.operators.materialize import write_scratch

UNDETERMINED = "und"
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Probability mass spread uniformly over all buckets to cover n-grams unseen in training.
_SMOOTHING = 0.02
# Names and loanwords occur in any text, so cap the evidence one word gives against a language.
_MIN_LIKELIHOOD_RATIO = 1e-4
_TOLERANCE = 1e-3
_RESULT_SCHEMA = "lang_pred string, score double, proportions map<string, double>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language labels and a (language, n-gram bucket) matrix of log probabilities."""

    languages: list[str]
    log_probabilities: np.ndarray


def learn_profiles(docs: DataFrame, max_languages: int = 256) -> LanguageProfiles:
    """Train n-gram profiles on the full ``text`` of every document with a ``lang`` label.

    Counts are pre-aggregated in each task before the shuffle. Each profile takes 512 KiB regardless
    of corpus size, and more than ``max_languages`` languages raise ``ValueError``. Texts without
    letters contribute nothing, and duplicate rows are counted every time.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    profiles_df = write_scratch(
        labelled.mapInArrow(_count_ngrams, "lang string, bucket int, count double")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .applyInArrow(_build_profile, "lang string, profile binary")
    )
    if profiles_df.count() > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages.")
    rows = sorted(profiles_df.collect())
    matrix = np.frombuffer(b"".join(row.profile for row in rows), np.float32)
    return LanguageProfiles([row.lang for row in rows], matrix.reshape(-1, _BUCKETS))


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 8.0
) -> DataFrame:
    """Add or replace ``lang_pred``, its proportion ``score``, and per-language ``proportions``.

    Each additional language must improve the log likelihood by ``penalty * log(1 + words)``. Ties
    go to the first language in profile order. Null texts and texts without letters get ``und``
    with score 0, as do all texts if ``profiles`` is empty. Each row is classified independently on
    its full text, with no shuffle.
    """
    max_bytes = SLICE_BYTES // max(1, len(profiles.languages) // 8)
    result = map_texts(
        "text",
        lambda texts: _identify_batch(texts, profiles, penalty),
        _RESULT_SCHEMA,
        max_bytes,
    )
    return docs.withColumns(
        {name: result[name] for name in ("lang_pred", "score", "proportions")}
    )


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and hash buckets for each n-gram length. Non-letters are separators."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(words).cast(pa.string()), " ", ""
    )
    chars, offsets = code_points(padded)
    alphabet = np.flatnonzero(np.bincount(chars))
    letter_lookup = np.zeros(chars.max(initial=0) + 1, np.uint64)
    letter_lookup[alphabet] = [
        char if chr(char).isalpha() else 0 for char in alphabet.tolist()
    ]
    symbols = letter_lookup[chars]
    word_idx = offsets_to_parent_indices(offsets)
    is_letter = symbols > 0
    hashes = (symbols + np.uint64(1)) * _HASH_FACTOR
    is_valid = is_letter
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        if length > 1:
            hashes = (hashes[:-1] + symbols[length - 1 :] + np.uint64(1)) * _HASH_FACTOR
            # An n-gram may start or end with a separator, but cannot have one in the middle.
            prev_is_letter = is_letter[length - 2 : -1]
            is_valid = (
                is_letter[1:] | prev_is_letter
                if length == 2
                else is_valid[:-1] & prev_is_letter
            )
        starts = np.flatnonzero(is_valid)
        yield word_idx[starts], (hashes[starts] >> np.uint64(64 - _BUCKET_BITS)).view(
            np.int64
        )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS))
    for batch in slice_batches(batches, limit=2 * SLICE_BYTES):
        for language in batch["lang"].unique():
            words = split_words(batch["text"].filter(pc.equal(batch["lang"], language)))
            word_counts = np.bincount(words.codes).astype(float)
            for word_idx, buckets in _hash_ngrams(words.distinct):
                counts[language.as_py()] += np.bincount(
                    buckets, word_counts[word_idx], _BUCKETS
                )
            if len(counts) > 64:
                yield _to_sparse_batch(*counts.popitem())
    yield from (_to_sparse_batch(*entry) for entry in counts.items())


def _to_sparse_batch(language: str, counts: np.ndarray) -> pa.RecordBatch:
    buckets = np.flatnonzero(counts).astype(np.int32)
    columns = [pa.repeat(language, len(buckets)), buckets, counts[buckets]]
    return pa.record_batch(columns, ["lang", "bucket", "count"])


def _build_profile(counts: pa.Table) -> pa.Table:
    dense = np.bincount(
        counts["bucket"].to_numpy(), counts["count"].to_numpy(), _BUCKETS
    )
    smoothed = (1 - _SMOOTHING) * dense / dense.sum() + _SMOOTHING / _BUCKETS
    profile = np.log(smoothed).astype(np.float32).tobytes()
    return pa.table({"lang": counts["lang"][:1], "profile": [profile]})


class _WordLikelihoods(NamedTuple):
    """Per-language likelihoods and counts for the distinct words of each document in a batch."""

    likelihoods: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def of(self, doc_mask: np.ndarray) -> Self:
        word_idx = np.flatnonzero(np.repeat(doc_mask, self.sizes))
        return _WordLikelihoods(
            self.likelihoods.take(word_idx, 1),
            self.counts[word_idx],
            self.sizes[doc_mask],
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values * self.counts, sizes_to_offsets(self.sizes)[:-1], axis=-1
        )

    def mixture(self, weights: np.ndarray) -> np.ndarray:
        return np.einsum(
            "lw,lw->w", self.likelihoods, np.repeat(weights, self.sizes, 1)
        )


def _identify_batch(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> pa.Array:
    weights = np.zeros((len(texts), len(profiles.languages) + 1))
    if profiles.languages:
        word_stats = _compute_word_likelihoods(texts, profiles)
        if (has_words := word_stats.sizes > 0).any():
            word_stats = word_stats._replace(sizes=word_stats.sizes[has_words])
            weights[has_words, 1:] = _select_languages(word_stats, penalty).T
    labels = pa.array([UNDETERMINED, *profiles.languages])
    doc_idx, lang_idx = np.nonzero(weights)
    offsets = sizes_to_offsets(np.count_nonzero(weights, 1)).astype(np.int32)
    proportions = pa.MapArray.from_arrays(
        offsets, labels.take(lang_idx), weights[doc_idx, lang_idx]
    )
    columns = [labels.take(weights.argmax(1)), pa.array(weights.max(1)), proportions]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "proportions"])


def _compute_word_likelihoods(
    texts: pa.Array, profiles: LanguageProfiles
) -> _WordLikelihoods:
    words = split_words(texts)
    n_words = len(words.distinct)
    log_probs = np.zeros((len(profiles.languages), n_words))
    has_letters = np.zeros(n_words, bool)
    for word_idx, buckets in _hash_ngrams(words.distinct):
        has_letters[word_idx] = True
        for lang_log_probs, profile in zip(log_probs, profiles.log_probabilities):
            lang_log_probs += np.bincount(word_idx, profile[buckets], n_words)
    # N-grams of different lengths carry redundant information, so average their log likelihoods.
    ratios = (
        np.exp((log_probs - log_probs.max(0)) / _MAX_NGRAM_LENGTH)
        + _MIN_LIKELIHOOD_RATIO
    )
    doc_idx, codes, counts = words.tallies()
    is_valid = has_letters[codes]
    sizes = np.bincount(doc_idx[is_valid], minlength=len(texts))
    return _WordLikelihoods(
        ratios.take(codes[is_valid], 1), counts[is_valid].astype(float), sizes
    )


def _select_languages(word_stats: _WordLikelihoods, penalty: float) -> np.ndarray:
    """Return the (language, document) weights of the sets with the best penalised likelihood.

    Languages are added in descending order of their weight in the full mixture. That mixture's
    likelihood is an upper bound for any subset, which allows the search to stop early.
    """
    n_languages = len(word_stats.likelihoods)
    cost = penalty * np.log1p(word_stats.total(1.0))
    monolingual_scores = word_stats.total(np.log(word_stats.likelihoods))
    best_weights = (
        np.arange(n_languages)[:, None] == monolingual_scores.argmax(0)
    ).astype(float)
    best_scores = monolingual_scores.max(0)
    full_weights, upper_bound = _run_em(
        word_stats, np.full(best_weights.shape, 1 / n_languages)
    )
    ranks = np.argsort(np.argsort(-full_weights, 0, kind="stable"), 0)
    for n_extra in range(1, n_languages):
        can_improve = upper_bound - n_extra * cost > best_scores
        if not can_improve.any():
            break
        init_weights = (full_weights * (ranks <= n_extra))[:, can_improve]
        weights, scores = _run_em(
            word_stats.of(can_improve), init_weights / init_weights.sum(0)
        )
        scores -= n_extra * cost[can_improve]
        improved = scores > best_scores[can_improve]
        doc_idx = np.flatnonzero(can_improve)[improved]
        best_weights[:, doc_idx], best_scores[doc_idx] = (
            weights[:, improved],
            scores[improved],
        )
    return best_weights


def _run_em(
    word_stats: _WordLikelihoods, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM until the mixture weights converge, checking each document independently."""
    active_idx = np.arange(weights.shape[1])
    active_stats = word_stats
    while len(active_idx):
        previous = weights[:, active_idx]
        updated = previous * active_stats.total(
            active_stats.likelihoods / active_stats.mixture(previous)
        )
        weights[:, active_idx] = updated = updated / updated.sum(0)
        if not (unconverged := np.abs(updated - previous).max(0) > _TOLERANCE).all():
            active_idx = active_idx[unconverged]
            active_stats = active_stats.of(unconverged)
    return weights, word_stats.total(np.log(word_stats.mixture(weights)))
