"""Synthetic texts and model files for tests."""

import random
import re
import struct
from pathlib import Path

from cohortmill.llm import vocabulary as model
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces   and\ttabs\r\n\x0b\x0c",
    "<s> </s> <unk> <0x41>",
    "\N{LOWER ONE EIGHTH BLOCK}marked \N{LOWER ONE EIGHTH BLOCK} space",
    "nul\x00 and \x1c separators\xa0that are\N{EM SPACE}no ASCII",
    "ÉCOLE École ΣΟΦΟΣ İstanbul STRAẞE e\N{COMBINING ACUTE ACCENT}",
    "漢字とかな 한글 \N{GRINNING FACE}\N{EGYPTIAN HIEROGLYPH A001} \N{REPLACEMENT CHARACTER}",
    "x" * 300 + " " * 70 + "the" * 40,
]


def make_documents(spark, texts, n_partitions: int = 3):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, enumerate(texts), DOCUMENTS_SCHEMA).repartition(
        n_partitions, "doc_id"
    )


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghiklmnoprstu"
):
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def split_ascii_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_tiny_model(
    path: Path,
    model_type: int,
    scores: dict[str, float],
    adds_prefix=True,
    squeezes=False,
):
    """Write a hand-encoded SentencePiece model without byte fallback and load its vocabulary."""

    def encode_field(field_number: int, content: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        fields = encode_field(1, text.encode()) + b"\x15" + struct.pack("<f", score)
        return encode_field(1, fields + bytes([0x18, piece_type]))

    special_pieces = [
        ("<unk>", 0, model.UNKNOWN),
        ("<s>", 0, model.CONTROL),
        ("</s>", 0, model.CONTROL),
    ]
    normal_pieces = [
        (t.replace(" ", model.SPACE_MARK), s, model.NORMAL) for t, s in scores.items()
    ]
    specs = encode_field(2, bytes([0x18, model_type])) + encode_field(
        3, bytes([0x18, adds_prefix, 0x20, squeezes])
    )
    path.write_bytes(
        b"".join(encode_piece(*piece) for piece in special_pieces + normal_pieces)
        + specs
    )
    return model.Vocabulary.load(str(path))
