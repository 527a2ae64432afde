"""Corpus operators as pipeline stages with the signature ``(spark, docs, data_dir) -> DataFrame``.

``data_dir`` contains the ``labels`` and ``benchmark`` tables. All stages except :func:`tokenize`
preserve the input columns. Rows with a null ``doc_id`` can't be matched, so they pass through the
deduplication and decontamination stages. Null text is treated as empty and stays null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.llm import piece_codec, toxicity
from cohortmill.llm.batches import configure_arrow_batch_size
from cohortmill.llm.corpus import deduplicate_by_key
from cohortmill.llm.decontamination import find_passages
from cohortmill.llm.inputs import read_table, load_standard_vocabulary
from cohortmill.llm.jaccard_join import group_near_duplicates
from cohortmill.llm.line_dedup import drop_repeated_lines
from cohortmill.operators.lookup import Lookup


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop all documents predicted toxic."""
    configure_arrow_batch_size(spark)
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return docs.where(model.score() < toxicity.THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop lines shared by three or more documents from all but one, and update ``n_chars``."""
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("given"))
    row = F.col("given").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_dropped") > 0, length).otherwise(
            F.col("given.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return drop_repeated_lines(wrapped).select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by ``doc_id`` and keep the smallest id in each group of near duplicates."""
    configure_arrow_batch_size(spark)
    duplicates = group_near_duplicates(docs).where("doc_id != component_id")
    unique_docs = deduplicate_by_key(docs, "doc_id", "text")
    return _exclude_documents(unique_docs, duplicates).union(
        docs.where("doc_id IS NULL")
    )


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _exclude_documents(
        docs, find_passages(docs, read_table(spark, data_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece ``ids`` and the token count ``n_tokens``."""
    configure_arrow_batch_size(spark)
    encoded = piece_codec.encode(
        docs, piece_codec.PieceCodec(load_standard_vocabulary())
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint")).drop("text")


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    excluded_ids = Lookup.of(excluded_docs.select("doc_id"))
    return excluded_ids.join(rows, ["doc_id"], "left_anti").select("row.*")
