"""A toxicity classifier regularized against identity-term bias.

Words, prefixes and suffixes are selected as features (*cues*) if they are significantly more
frequent in texts labelled toxic than in clean ones. A text is scored by its most toxic passage: the
logit is a bias plus the weights of the features in that passage. Benign text therefore neither
dilutes a toxic passage nor accumulates into a toxic score.

Labelled data tend to mention some groups mostly in toxic texts. Counterfactual logit pairing (Garg
et al., 2019) mitigates this: identity terms in labelled sentences are swapped for others, and the
training loss includes the squared difference between the logits.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.batches import (
    to_list_array,
    code_points,
    map_texts,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    slice_batches,
    split_words,
    sanitize_text,
)
from cohortmill.llm.identity_terms import IDENTITY_TERMS, generate_counterfactuals
from cohortmill.llm.paired_regression import Sparse, fit_paired, sigmoid
from cohortmill.llm.parity_sketch import shingle_sets
from cohortmill.operators.materialize import Store, measured, temporary_store

THRESHOLD = 0.7
PASSAGE_WORDS = 256
# Feature values are scaled up in texts shorter than a passage, by at most this factor.
_MAX_EMPHASIS = 2
# Repeats of a word within this many words are ignored.
_REPEAT_WINDOW_WORDS = 64
_PREFIXES, _SUFFIXES = (3, 4, 5, 6), (4, 5)
# Scripts written without spaces start at this code point. Each character counts as a word.
_FIRST_IDEOGRAPH = 0x2E80
# Feature selection: the minimum toxic-to-clean frequency ratio, the z-score for its lower
# confidence bound, and the maximum number of occurrences counted per text.
_LEAST_RATIO, _CONFIDENCE, _MOST_USES = 3, 3, 8
_PASSAGE_SCHEMA = "array<struct<cue: int, value: double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and regularization settings for training.

    Training uses at most ``max_per_label`` documents per label and ``max_pairs`` counterfactual
    pairs, both sampled by hash, and the ``max_cues`` strongest features. ``counterfactual`` is the
    weight of the pairing loss; 0 disables it. ``ridge`` regularizes each weight toward its
    feature's log frequency ratio.
    """

    max_per_label: int = 10_000
    max_pairs: int = 100_000
    max_cues: int = 50_000
    counterfactual: float = 1.0
    ridge: float = 0.2
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model defined by feature hashes (``cues``), their weights and a bias term.

    If a word matches several features, only the first in ``cues`` is used.
    """

    cues: pd.Index
    weights: np.ndarray
    bias: float = 0.0

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null or empty text scores lowest."""
        return map_texts(text, self._score_texts, "double")

    def worst_passage(self, text: Column | str = "text") -> Column:
        """Return the index (``cue``) and ``value`` of each feature in the top-scoring passage."""
        return map_texts(text, self._list_cues, _PASSAGE_SCHEMA)

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.bias + self._worst_passages(texts).times(self.weights))
        )

    def _list_cues(self, texts: pa.Array) -> pa.Array:
        text_ids, cue_ids, values, _ = self._worst_passages(texts)
        entries = pa.StructArray.from_arrays(
            [cue_ids.astype(np.int32), values], ["cue", "value"]
        )
        return to_list_array(
            entries, np.searchsorted(text_ids, np.arange(len(texts) + 1))
        )

    def _worst_passages(self, texts: pa.Array) -> Sparse:
        words, no_cue = split_words(texts), len(self.cues)
        word_ids, hashes = _extract_features(words.distinct)
        matches = self.cues.get_indexer(hashes)
        cue_by_word = np.full(len(words.distinct), no_cue)
        np.minimum.at(cue_by_word, word_ids[matches >= 0], matches[matches >= 0])
        hits = np.flatnonzero((cue_by_word < no_cue)[words.codes])
        codes = words.codes[hits]
        text_ids = np.searchsorted(words.offsets, hits, "right") - 1
        # Pad by one passage length between texts so that no passage spans two of them.
        positions = hits + text_ids * PASSAGE_WORDS

        order = np.argsort(codes, kind="stable")
        keep_mask = np.ones(len(hits), bool)
        keep_mask[order[1:]] = (np.diff(codes[order]) > 0) | (
            np.diff(positions[order]) > _REPEAT_WINDOW_WORDS
        )
        cue_ids = cue_by_word[codes[keep_mask]]
        text_ids = text_ids[keep_mask]
        positions = positions[keep_mask]

        ends = np.searchsorted(positions, positions + PASSAGE_WORDS)
        prefix_sums = sizes_to_offsets(np.rint(self.weights[cue_ids] * 2**20))
        top_starts = np.lexsort((prefix_sums[:-1] - prefix_sums[ends], text_ids))[
            run_offsets(text_ids)[:-1]
        ]
        selected = concat_ranges(top_starts, ends[top_starts] - top_starts)
        scale = np.sqrt(PASSAGE_WORDS / np.diff(words.offsets)[text_ids[selected]])
        return Sparse(
            text_ids[selected],
            cue_ids[selected],
            scale.clip(1, _MAX_EMPHASIS),
            len(texts),
        )


def classify(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Rows are scored independently using only ``text``, with no shuffle.
    """
    scored = docs.withColumn("score", model.score())
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on documents (``doc_id, text``) that have a 0 or 1 label (``doc_id, toxic``).

    Exact and near duplicates count once. Rows with no id, label or words are excluded. For
    duplicate ids, the maximum text and label are used. Other columns are ignored. Unless both
    classes are present, no features are selected and every text scores the smoothed fraction of
    toxic labels, or 0.5 if there are no labels.
    """
    with temporary_store(docs.sparkSession) as store:
        sampled_labels, bias_correction = _sample_per_label(
            labels, config.max_per_label
        )
        examples, counts = _deduplicate_examples(docs, sampled_labels, store)
        prior_model = _select_features(
            examples, counts["toxic"], counts["clean"], config.max_cues
        )
        rows = examples.select(
            "doc_id", "toxic", prior_model.worst_passage().alias("cues")
        )
        rows = rows.toArrow().sort_by("doc_id")
        pairs = generate_counterfactuals(examples, config.identity_terms)
        pairs = store(
            pairs.orderBy(F.xxhash64("sentence", "swapped")).limit(config.max_pairs)
        )
        original, swapped = (
            pairs.select(*map(prior_model.worst_passage, pairs.columns))
            .toArrow()
            .columns
        )
    weights, bias = fit_paired(
        _to_sparse_matrix(rows["cues"]),
        rows["toxic"].to_numpy(),
        _to_sparse_matrix(original).minus(_to_sparse_matrix(swapped)),
        prior=prior_model.weights,
        pairing=config.counterfactual,
        ridge=config.ridge,
    )
    return ToxicityModel(prior_model.cues, weights, bias + bias_correction)


def _sample_per_label(labels: DataFrame, max_per_label: int) -> tuple[DataFrame, float]:
    """Sample at most ``max_per_label`` rows of ``doc_id, toxic`` per label.

    Also returns the logit offset that corrects for the downsampling.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    totals = dict(valid_labels.groupBy("toxic").count().collect())
    downsampling = {
        label: max(1, totals.get(label, 0) / max_per_label) for label in (True, False)
    }
    toxic, clean = (
        valid_labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_label)
        for label in (True, False)
    )
    return toxic.union(clean), math.log(downsampling[True] / downsampling[False])


def _deduplicate_examples(
    docs: DataFrame, sampled_labels: DataFrame, store: Store
) -> tuple[DataFrame, dict[str, int]]:
    """Return the sampled documents without near duplicates, and their counts per label.

    Near duplicates would make every word they contain look predictive. A document is kept if, for
    most of its smallest shingle hashes, it has the lowest id with that hash and label.
    """
    examples = store(
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("marks", map_texts("text", _min_shingle_hashes, "array<bigint>"))
    )
    representatives, counts = measured(
        examples.selectExpr(
            "toxic", "struct(doc_id, size(marks) AS size) AS doc", "explode(marks)"
        )
        .groupBy("toxic", "col")
        .agg(F.min("doc").alias("doc"))
        .groupBy("toxic", "doc")
        .count()
        .where("2 * count > doc.size")
        .select("doc.doc_id", "toxic"),
        toxic=F.count_if("toxic"),
        clean=F.count_if(~F.col("toxic")),
    )
    return (
        examples.drop("marks").join(
            F.broadcast(representatives), "doc_id", "left_semi"
        ),
        counts,
    )


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, width=5)
    sizes = np.minimum(sets.sizes, 7)
    return to_list_array(
        sets.hashes[concat_ranges(sets.offsets[:-1], sizes)].view(np.int64),
        sizes_to_offsets(sizes),
    )


def _select_features(
    examples: DataFrame, n_toxic: int, n_clean: int, max_cues: int
) -> ToxicityModel:
    """Select features, strongest first, weighted by a lower bound on their log frequency ratio."""
    if not n_toxic or not n_clean:
        return ToxicityModel(pd.Index([], np.int64), np.zeros(0))
    toxic = F.col("toxic")
    clean = F.col("clean")
    z = _CONFIDENCE
    # Odds at the lower bound of the Wilson interval for the fraction of occurrences in toxic texts.
    margin = z * F.sqrt(toxic * clean / (toxic + clean) + z**2 / 4)
    odds = (toxic + z**2 / 2 - margin) / (clean + z**2 / 2 + margin)
    cues = (
        examples.mapInArrow(
            _count_features, "feature long, toxic long, clean long, texts long"
        )
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "clean", "texts")))
        .withColumn("ratio", odds * n_clean / n_toxic)
        .where((F.col("texts") > 1) & (F.col("ratio") >= _LEAST_RATIO))
        .orderBy(F.desc("ratio"), "feature")
        .limit(max_cues)
        .toArrow()
    )
    return ToxicityModel(
        pd.Index(cues["feature"].to_numpy()), np.log(cues["ratio"].to_numpy())
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each feature's toxic and clean occurrences and toxic document frequency per slice."""
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        word_ids, hashes = _extract_features(words.distinct)
        feature_ids, features = pd.factorize(
            hashes[np.argsort(word_ids, kind="stable")]
        )
        features_per_word = np.bincount(word_ids, minlength=len(words.distinct))
        sizes = features_per_word[words.codes]
        pairs = feature_ids[
            concat_ranges(sizes_to_offsets(features_per_word)[words.codes], sizes)
        ]
        pairs |= np.repeat(words.owners << 32, sizes)
        pairs.sort()
        runs = run_offsets(pairs)
        pairs, counts = pairs[runs[:-1]], np.minimum(np.diff(runs), _MOST_USES)
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)[pairs >> 32]
        totals = (
            np.bincount(pairs & 0xFFFFFFFF, w)
            for w in (counts * toxic, counts * ~toxic, toxic)
        )
        columns = [features, *(total.astype(np.int64) for total in totals)]
        yield pa.record_batch(columns, ["feature", "toxic", "clean", "texts"])


def _to_sparse_matrix(passages: pa.ChunkedArray) -> Sparse:
    lists = passages.combine_chunks()
    cue_ids, values = (field.to_numpy() for field in lists.flatten().flatten())
    return Sparse(lists.value_parent_indices().to_numpy(), cue_ids, values, len(lists))


def _extract_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and hashes for each alphanumeric run and its prefixes and suffixes.

    Hashes sort by feature type, so ties between equally strong features resolve to the word's
    longest prefix, which its inflected forms also share.
    """
    char_codes, offsets = code_points(words)
    present = np.flatnonzero(np.bincount(char_codes))
    lowercase = np.zeros(char_codes.max(initial=0) + 1, np.int64)
    lowercase[present] = [
        ord(c.lower()[0]) if c.isalnum() else 0 for c in map(chr, present.tolist())
    ]
    symbols = lowercase[char_codes]
    is_boundary = np.ones(len(char_codes) + 1, bool)
    breaks_run = (symbols == 0) | (symbols >= _FIRST_IDEOGRAPH)
    is_boundary[1:-1] = breaks_run[1:] | breaks_run[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    sums = np.append(
        np.uint64(0),
        np.cumsum(splitmix64(concat_ranges(0, np.diff(bounds)) << 21 | symbols)),
    )
    runs = np.flatnonzero(symbols[bounds[:-1]])
    start, stop = bounds[runs], bounds[runs + 1]
    word_ids = np.searchsorted(offsets, start, "right") - 1

    feature_word_ids, hashes = [], []

    def add_features(min_length: int, values: np.ndarray) -> None:
        eligible = np.flatnonzero(stop - start >= min_length)
        feature_word_ids.append(word_ids[eligible])
        hashes.append(
            (values[eligible] >> np.uint64(4)).view(np.int64) | len(hashes) << 60
        )

    for length in reversed(_PREFIXES):
        add_features(length, sums[np.minimum(start + length, stop)] - sums[start])
    add_features(1, splitmix64(sums[stop] - sums[start]))
    suffix_hash = np.zeros(len(word_ids), np.uint64)
    for length in range(1, max(_SUFFIXES) + 1):
        suffix_hash = splitmix64(
            suffix_hash + symbols[np.maximum(stop - length, 0)].view(np.uint64)
        )
        if length in _SUFFIXES:
            add_features(length, suffix_hash)
    return np.concatenate(feature_word_ids), np.concatenate(hashes)
