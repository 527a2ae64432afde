"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

Each word starts as a sequence of characters. Adjacent pairs that form a piece are merge candidates;
the highest-scoring one (leftmost on ties) is merged until none remain. Merging is vectorized over
all distinct words in a batch slice, with one matrix row per word.
"""

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.llm import vocabulary as model
from cohortmill.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    to_list_array,
    code_points,
    flatten_bytes,
    flatten_lists,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    split_by_size,
)
from cohortmill.llm.vocabulary import SPACE_MARK, Vocabulary

_SPACE = ord(" ")
_NO_MERGE = np.iinfo(np.int32).max
# Scanning a row for its best pair is quadratic in the word's length, so longer words use a heap.
_MATRIX_WIDTH = 48


def encode(docs: DataFrame, codec: "PieceCodec") -> DataFrame:
    """Add or replace ``ids`` with the piece ids of the full ``text``, without BOS or EOS ids.

    Null or empty text yields no ids. Rows are encoded independently, with no shuffle.
    """
    return docs.withColumn("ids", map_texts("text", codec.encode, "array<int>"))


def decode(docs: DataFrame, codec: "PieceCodec") -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from ``ids``.

    Null lists are treated as empty and null ids are skipped. Out-of-vocabulary ids decode as the
    unknown piece.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            yield from (
                codec.decode(id_lists[span])
                for span in split_by_size(sizes, SLICE_BYTES)
            )

    return docs.withColumn(
        "decoded", F.arrow_udf(decode_batches, "string")(F.array_compact("ids"))
    )


def round_trip(text: Column | str, codec: "PieceCodec") -> Column:
    """Encode and decode ``text`` in one pass, returning a struct of ``ids`` and ``decoded``."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    return map_texts(text, encode_and_decode, "ids array<int>, decoded string")


class PieceCodec:
    """Encoder and decoder for Arrow arrays that matches the sentencepiece library.

    The first row of each array, and every ``check_every``-th row after it, is validated against
    that library, and a mismatch fails the task. Use 1 to check every row or 0 to disable checks.
    """

    def __init__(self, vocabulary: Vocabulary, check_every: int = 256):
        has_unsupported_pieces = np.isin(
            vocabulary.kinds, (model.USER_DEFINED, model.UNUSED)
        ).any()
        if (
            vocabulary.model_type != model.BPE
            or vocabulary.rewrites_text
            or has_unsupported_pieces
        ):
            raise ValueError(
                "Only BPE models that leave text as it is, and have no user-defined or unused "
                "pieces, are supported."
            )
        self.vocabulary = vocabulary
        self._check_every = check_every
        self._size = len(vocabulary.pieces)
        self._byte_ids = vocabulary.byte_ids
        self._library = None
        pieces = vocabulary.surfaces()
        self._splits_words = not any(" " in piece.lstrip(" ") for piece in pieces)

        # Out-of-vocabulary characters also get symbol ids, offset by the vocabulary size.
        symbols = {c: self._size + ord(c) for piece in pieces for c in piece} | pieces
        characters = {
            ord(piece): piece_id
            for piece, piece_id in pieces.items()
            if len(piece) == 1
        }
        merges = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: piece_id
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._characters = pd.Index(list(characters), np.int32)
        self._character_ids = np.array([*characters.values(), -1], np.int32)
        self._merges = merges
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged_ids = np.array([*merges.values(), -1], np.int32)
        ranks = np.unique(-vocabulary.scores, return_inverse=True)[1]
        self._ranks = np.append(ranks, _NO_MERGE).astype(np.int32)
        self._surfaces = pa.array(
            map(self._surface, range(self._size)), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids."""
        words, word_offsets = self._cut_words(texts)
        word_dict = words.dictionary_encode()
        encoded = self._encode_words(word_dict.dictionary.cast(pa.string())).take(
            word_dict.indices
        )
        ids, offsets = flatten_lists(encoded)
        if not len(self._byte_ids):
            ids, offsets = self._merge_unknowns(ids, offsets[word_offsets])
        else:
            offsets = offsets[word_offsets]
        return self._checked("encode", texts, to_list_array(ids, offsets))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids, offsets = flatten_lists(id_lists)
        ids = np.where((ids >= 0) & (ids < self._size), ids, self.vocabulary.unknown_id)
        data, bounds = flatten_bytes(self._surfaces.take(ids))
        # Control pieces emit no text, but a multi-byte character must not span one.
        splits = np.union1d(
            offsets, np.flatnonzero(self.vocabulary.kinds[ids] == model.CONTROL)
        )
        data, ends = flatten_bytes(_decode_utf8(to_binary_array(data, bounds[splits])))
        texts = to_binary_array(data, ends[np.searchsorted(splits, offsets)])
        if self.vocabulary.adds_prefix and len(data):
            first = np.searchsorted(bounds, bounds[offsets[:-1]], "right") - 1
            is_normal = (
                self.vocabulary.kinds[ids[np.minimum(first, len(ids) - 1)]]
                == model.NORMAL
            )
            has_prefix = pc.and_(pc.starts_with(texts, " "), pa.array(is_normal))
            texts = pc.if_else(
                has_prefix, pc.binary_replace_slice(texts, 0, 1, ""), texts
            )
        return self._checked(
            "decode", to_list_array(ids, offsets), texts.cast(pa.string())
        )

    def _cut_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts before each run of spaces, provided no merge can cross that boundary."""
        texts = texts.cast(pa.string())
        if SPACE_MARK.encode() in flatten_bytes(texts)[0].tobytes():
            texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.vocabulary.adds_prefix:
            prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
            texts = pc.binary_join_element_wise(prefixes, texts, "")
        data, offsets = flatten_bytes(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._splits_words:
            is_word_start[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_word_start[offsets] = True
        splits = np.flatnonzero(is_word_start)
        return to_binary_array(data, splits), np.searchsorted(splits, offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        char_codes, offsets = code_points(words)
        symbols = self._character_ids[self._characters.get_indexer(char_codes)]
        symbols = np.where(symbols < 0, self._size + char_codes, symbols)
        starts, sizes = offsets[:-1], np.diff(offsets)
        long_words = np.flatnonzero(sizes > _MATRIX_WIDTH)
        self._merge_short(symbols, starts, sizes)
        for word in long_words:
            merged = self._merge_long(
                symbols[starts[word] : offsets[word + 1]].tolist()
            )
            symbols[starts[word] : starts[word] + len(merged)], sizes[word] = (
                merged,
                len(merged),
            )
        return self._spell_out(
            symbols[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Apply BPE merges to short words in place, grouped by length from longest to shortest.

        After each merge, a word moves to the group that is one symbol shorter.
        """
        initial_sizes = sizes.copy()
        initial_candidates = self._merged(symbols[:-1], symbols[1:])
        max_width = int(sizes.max(initial=1, where=sizes <= _MATRIX_WIDTH))
        words = np.empty(0, np.int64)
        rows = np.empty((0, max_width), np.int32)
        candidates = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(initial_sizes == width)
            cells = starts[new_words, None] + np.arange(width)
            words = np.concatenate([words, new_words])
            rows = np.concatenate([rows, symbols[cells]])
            candidates = np.concatenate([candidates, initial_candidates[cells[:, :-1]]])
            best = np.zeros(len(words), np.int64)
            piece_ids = np.full(len(words), -1)
            if width > 1:
                best = self._ranks[candidates].argmin(1)
                piece_ids = candidates[np.arange(len(words)), best]
            done = np.flatnonzero(piece_ids < 0)
            active = np.flatnonzero(piece_ids >= 0)
            symbols[starts[words[done], None] + np.arange(width)] = rows[done]
            sizes[words[done]] = width
            if width > 1:
                words = words[active]
                rows = rows.take(active, 0)
                candidates = candidates.take(active, 0)
                rows, candidates = self._apply(
                    rows, candidates, best[active], piece_ids[active]
                )

    def _apply(
        self,
        rows: np.ndarray,
        candidates: np.ndarray,
        positions: np.ndarray,
        piece_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each row's selected pair with its piece and update the adjacent candidates."""
        n_rows, width = rows.shape
        keep_mask = (
            np.arange(width, dtype=np.int8) != positions.astype(np.int8)[:, None]
        )
        rows = rows[keep_mask].reshape(n_rows, width - 1)
        candidates = candidates[keep_mask[:, :-1]].reshape(n_rows, width - 2)
        rows[np.arange(n_rows), positions] = piece_ids
        for pair_positions in (positions - 1, positions):
            row = np.flatnonzero((pair_positions >= 0) & (pair_positions < width - 2))
            cell = row * (width - 1) + pair_positions[row]
            candidates.put(
                cell - row, self._merged(rows.take(cell), rows.take(cell + 1))
            )
        return rows, candidates

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged_ids[
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        size, heap = len(symbols), []
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))

        def push_candidate(left: int) -> None:
            if left >= 0 and next_idx[left] < size:
                pair = symbols[left] << 32 | symbols[next_idx[left]]
                if pair in self._merges:
                    heapq.heappush(
                        heap, (int(self._ranks[self._merges[pair]]), left, pair)
                    )

        for position in range(size):
            push_candidate(position)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = next_idx[left]
            if right < size and symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = self._merges[pair], -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol >= 0]

    def _spell_out(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Replace out-of-vocabulary characters with byte fallback ids or the unknown id."""
        oov_idx = np.flatnonzero(symbols >= self._size)
        if not len(oov_idx) or not len(self._byte_ids):
            symbols[oov_idx] = self.vocabulary.unknown_id
            return to_list_array(symbols, offsets)
        char_codes = symbols[oov_idx] - self._size
        sizes = np.ones(len(symbols), np.int64)
        sizes[oov_idx] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], char_codes, "right"
        )
        utf8_bytes = char_codes.astype("<i4").tobytes().decode("utf-32-le").encode()
        ids = np.repeat(symbols, sizes)
        ids[ids >= self._size] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return to_list_array(ids, sizes_to_offsets(sizes)[offsets])

    def _merge_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Collapse consecutive unknown ids into one, for models without byte fallback."""
        is_unknown = ids == self.vocabulary.unknown_id
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = ~(is_unknown[1:] & is_unknown[:-1])
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], sizes_to_offsets(keep_mask)[offsets]

    def _surface(self, piece_id: int) -> bytes:
        piece = self.vocabulary.pieces[piece_id]
        kind = self.vocabulary.kinds[piece_id]
        if kind == model.BYTE:
            return bytes([int(piece[1:-1], 16)])
        special_surfaces = {
            model.CONTROL: "",
            model.UNKNOWN: self.vocabulary.unknown_surface,
        }
        return special_surfaces.get(kind, piece.replace(SPACE_MARK, " ")).encode()

    def _checked(self, operation: str, inputs: pa.Array, results: pa.Array) -> pa.Array:
        if self._check_every:
            if self._library is None:
                proto = self.vocabulary.model_bytes
                self._library = sentencepiece.SentencePieceProcessor(model_proto=proto)
            for row in range(0, len(inputs), self._check_every):
                value = inputs[row].as_py()
                if (
                    value
                    and getattr(self._library, operation)(value) != results[row].as_py()
                ):
                    raise ValueError(
                        f"sentencepiece would {operation} {value[:80]!r} differently."
                    )
        return results


def _decode_utf8(binaries: pa.Array) -> pa.Array:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return binaries.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            value.decode(errors="surrogateescape") for value in binaries.to_pylist()
        )
        return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])
