"""Text scoring with a unigram subword language model, marginalised over all segmentations.

A text is modelled as space-prefixed words followed by an end-of-sequence (EOS) token. The pieces
that match substrings of a word form a lattice, and the forward algorithm sums the probabilities of
all paths through it in log space (Kudo, 2018). Pieces never cross word boundaries, so each distinct
word in a slice is scored once. The pass is vectorised across words, one character at a time.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm import vocabulary as model
from cohortmill.llm.batches import (
    code_points,
    map_texts,
    slice_batches,
    split_by_size,
    split_words,
)
from cohortmill.llm.vocabulary import Vocabulary

_LATTICE_BYTES = 2**18
_CODE_POINT_BITS = 21
# Pseudocount added to every piece so that no text has zero probability.
_PRIOR_COUNT = 0.01


def score_documents(docs: DataFrame, language_model: "LatticeModel") -> DataFrame:
    """Add or replace ``score``, the log10 probability of the full ``text``.

    Texts are split into words on ASCII whitespace, and A-Z is lowercased. A null or empty text gets
    the probability of the EOS token alone. Each row is scored independently, with no shuffle.
    """
    return docs.withColumn(
        "score", map_texts("text", language_model.score_texts, "double")
    )


def refit(
    language_model: "LatticeModel",
    word_counts: DataFrame,
    n_documents: int,
    passes: int = 2,
) -> "LatticeModel":
    """Refit piece probabilities by expectation-maximisation, keeping the vocabulary fixed.

    ``word_counts`` has columns ``word, count``. Each pass sums the expected piece counts over all
    words; a task emits at most one value per piece. The model is unchanged if ``n_documents`` is 0.
    """
    valid_words = word_counts.select("word", "count").dropna()
    for _ in range(passes if n_documents else 0):
        partials = valid_words.mapInArrow(
            language_model.expected_uses, "piece bigint, uses double"
        )
        totals = partials.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        counts = _PRIOR_COUNT * np.isfinite(language_model.log_probabilities)
        counts[totals["piece"].to_numpy()] += totals["uses"].to_numpy()
        counts[language_model.end_id] += n_documents
        with np.errstate(divide="ignore"):
            log_probs = np.log(counts / counts.sum())
        language_model = replace(language_model, log_probabilities=log_probs)
    return language_model


class _Edges(NamedTuple):
    """Lattice edges that end at the same depth.

    A negative piece id ``~c`` encodes the out-of-vocabulary (OOV) code point ``c``.
    """

    word: np.ndarray
    start: np.ndarray
    piece: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True)
class LatticeModel:
    """Natural-log probabilities indexed by piece id, and a trie for matching pieces in a word.

    Out-of-vocabulary characters use byte fallback if available, and the unknown piece otherwise.
    """

    log_probabilities: np.ndarray
    end_id: int
    unknown_id: int
    byte_ids: np.ndarray
    steps: pd.Index
    step_pieces: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> Self:
        """Build a model from a vocabulary's scores.

        Unigram scores are already log probabilities. Scores in a merge-based vocabulary only rank
        the pieces, so the ranks are converted to probabilities with Zipf's law. The EOS, byte and
        unknown pieces have no score and get the probability of the rarest piece.
        """
        pieces = vocabulary.surfaces()
        byte_ids = vocabulary.byte_ids
        piece_ids = np.array(list(pieces.values()))
        piece_scores = vocabulary.scores[piece_ids].astype(float)
        if vocabulary.model_type != model.UNIGRAM:
            piece_scores = -np.log1p(
                np.argsort(np.argsort(-piece_scores, kind="stable"))
            )
        scores = np.full(len(vocabulary.pieces), -np.inf)
        scores[piece_ids] = piece_scores
        fallback_ids = byte_ids if len(byte_ids) else [vocabulary.unknown_id]
        scores[[vocabulary.end_id, *fallback_ids]] = piece_scores.min()

        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(["", *prefixes])}
        return cls(
            log_probabilities=scores - np.logaddexp.reduce(scores),
            end_id=vocabulary.end_id,
            unknown_id=vocabulary.unknown_id,
            byte_ids=byte_ids,
            steps=pd.Index(
                [nodes[p[:-1]] << _CODE_POINT_BITS | ord(p[-1]) for p in prefixes]
            ),
            step_pieces=np.array(
                [*(pieces.get(prefix, -1) for prefix in prefixes), -1]
            ),
        )

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Return the log10 probability of each text."""
        words = split_words(texts)
        word_scores = np.empty(len(words.distinct))
        for span in split_by_size(
            pc.binary_length(words.distinct).to_numpy(), _LATTICE_BYTES
        ):
            forward, offsets, _ = self._forward(words.distinct[span])
            word_scores[span] = forward[offsets[1:] + np.arange(len(offsets) - 1)]
        totals = np.bincount(words.owners, word_scores[words.codes], len(texts))
        return pa.array((totals + self.log_probabilities[self.end_id]) / np.log(10))

    def expected_uses(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``piece, uses``: the expected count of each piece, weighted by word count."""
        piece_counts = np.zeros(len(self.log_probabilities))
        for batch in slice_batches(batches, "word", _LATTICE_BYTES):
            forward, offsets, lattice = self._forward(batch["word"], keep_edges=True)
            roots = offsets[:-1] + np.arange(len(batch))
            # Backward pass: propagate each word's count from its last node by edge posterior.
            node_counts = np.zeros(len(forward))
            node_counts[roots + np.diff(offsets)] = batch["count"].to_numpy()
            for depth, edges in reversed(list(enumerate(lattice, 1))):
                src = roots[edges.word] + edges.start
                dst = roots[edges.word] + depth
                edge_counts = node_counts[dst] * np.exp(
                    forward[src] + edges.weight - forward[dst]
                )
                np.add.at(node_counts, src, edge_counts)
                is_oov = edges.piece < 0
                np.add.at(piece_counts, edges.piece[~is_oov], edge_counts[~is_oov])
                fallback_ids, char_idx = self._spell(~edges.piece[is_oov])
                np.add.at(piece_counts, fallback_ids, edge_counts[is_oov][char_idx])
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    def _forward(
        self, words: pa.Array, keep_edges: bool = False
    ) -> tuple[np.ndarray, np.ndarray, list[_Edges]]:
        """Return the log probability of every word prefix, the word offsets and the lattice edges.

        The ``n``-character prefix of word ``w`` is at index ``offsets[w] + w + n``.
        """
        chars, offsets = code_points(
            pc.binary_join_element_wise(" ", words.cast(pa.string()), "")
        )
        lengths = np.diff(offsets)
        # Sort longest first, so the words still active at any depth are a prefix of this order.
        order = np.argsort(-lengths, kind="stable")
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        word_starts = offsets[order]
        roots = offsets[order] + order
        forward = np.zeros(len(chars) + len(words))
        lattice = []
        word_idx = starts = nodes = np.empty(0, np.int64)
        for depth, n_active in enumerate(active_counts.tolist()):
            active = word_idx < n_active
            word_idx = np.concatenate([np.arange(n_active), word_idx[active]])
            starts = np.concatenate([np.full(n_active, depth), starts[active]])
            nodes = np.concatenate([np.zeros(n_active, np.int64), nodes[active]])
            current_chars = chars[word_starts[:n_active] + depth]
            transitions = self.steps.get_indexer(
                nodes << _CODE_POINT_BITS | current_chars[word_idx]
            )
            piece_ids = self.step_pieces[transitions]
            weights = self.log_probabilities[piece_ids]
            matches = piece_ids >= 0
            if len(oov_idx := np.flatnonzero(~matches[:n_active])):
                fallback_ids, char_idx = self._spell(current_chars[oov_idx])
                weights[oov_idx] = np.bincount(
                    char_idx, self.log_probabilities[fallback_ids]
                )
                piece_ids[oov_idx], matches[oov_idx] = ~current_chars[oov_idx], True

            matches = np.flatnonzero(matches)
            edges = _Edges(
                word_idx[matches], starts[matches], piece_ids[matches], weights[matches]
            )
            path_scores = forward[roots[edges.word] + edges.start] + edges.weight
            max_scores = path_scores[:n_active].copy()
            np.maximum.at(max_scores, edges.word[n_active:], path_scores[n_active:])
            sum_exp = np.bincount(
                edges.word, np.exp(path_scores - max_scores[edges.word])
            )
            forward[roots[:n_active] + depth + 1] = max_scores + np.log(sum_exp)
            if keep_edges:
                lattice.append(edges._replace(word=order[edges.word]))
            active = np.flatnonzero(transitions >= 0)
            word_idx = word_idx[active]
            starts = starts[active]
            nodes = transitions[active] + 1
        return forward, offsets, lattice

    def _spell(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return fallback piece ids for OOV code points, and each piece's index into ``chars``."""
        if not len(self.byte_ids):
            return np.full(len(chars), self.unknown_id), np.arange(len(chars))
        utf8 = np.frombuffer(
            chars.astype("<i4").tobytes().decode("utf-32-le").encode(), np.uint8
        )
        return self.byte_ids[utf8], np.cumsum(utf8 & 0xC0 != 0x80) - 1
