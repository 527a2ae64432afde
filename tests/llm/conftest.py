"""Fixtures for the corpus tests."""

import pytest
import sentencepiece

from cohortmill.llm.inputs import load_standard_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_standard_vocabulary()


@pytest.fixture(scope="session")
def library(vocabulary):
    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model_bytes)
