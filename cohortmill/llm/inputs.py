"""Load the input tables and tokenizer used by the built-in queries and pipeline stages."""

import os

from pyspark.sql import DataFrame, SparkSession

from cohortmill.llm.vocabulary import Vocabulary
from cohortmill.sources import storage

STANDARD_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(storage.escape_glob(f"{data_dir}/{name}.parquet"))


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the standard model from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {STANDARD_MODEL}."
        )
    return Vocabulary.load(os.path.join(tokenizer_dir, STANDARD_MODEL))
