"""Queries that apply each corpus operator to a full table in a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.llm import language_id, lattice_lm, toxicity, warc
from cohortmill.llm.decontamination import flag_contaminated
from cohortmill.llm.embedding_dedup import group_similar_embeddings
from cohortmill.llm.inputs import read_table, load_standard_vocabulary
from cohortmill.llm.jaccard_join import group_near_duplicates
from cohortmill.llm.line_dedup import drop_repeated_lines
from cohortmill.llm.packing import Tokenizer, write_packed
from cohortmill.llm.piece_codec import PieceCodec, round_trip
from cohortmill.llm.warc_salvage import salvage
from cohortmill.llm.word_counts import WordCounts
from cohortmill.operators.materialize import write_scratch
from cohortmill.sources import storage


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return an index of those written."""
    vocabulary = load_standard_vocabulary()
    tokenizer = Tokenizer(
        PieceCodec(vocabulary).encode, len(vocabulary.pieces), vocabulary.end_id
    )
    output_dir = storage.new_scratch_path(spark, "packed")
    index = write_packed(
        read_table(spark, data_dir, "documents"), tokenizer, output_dir
    )
    return index.withColumn("folder", F.lit(output_dir))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items, and list the matches."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_table(spark, data_dir, "documents"), benchmark)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents and hash the remaining text."""
    cleaned = drop_repeated_lines(_read_texts(spark, data_dir))
    text_digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", text_digest)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a third of the labels held out."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.classify(docs, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with cosine similarity of 0.95 or more and pick one per group to keep."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's metadata."""
    output_dir = storage.new_scratch_path(spark, "warc")
    manifest = warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    pages = warc.extract_archived_pages(
        write_scratch(salvage(manifest, payloads=False))
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a word model and a subword lattice model, holding out a seventh.

    Returns one row per input row. Rows with a null id are excluded from training and have a null
    ``held_out``.
    """
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(2, of=7)
    counts = WordCounts(docs, ~held_out)
    initial_model = lattice_lm.LatticeModel.of(load_standard_vocabulary())
    fitted_model = lattice_lm.refit(initial_model, counts.table, counts.n_documents)
    scores = counts.compared_with(lattice_lm.score_documents(docs, fitted_model))
    baseline_columns = ("n_tokens", "n_known", "train_tokens", "base_score")
    return scores.select("doc_id", held_out, *baseline_columns, "score")


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with SentencePiece and return digests of both results."""
    pieces = round_trip("text", PieceCodec(load_standard_vocabulary())).alias("pieces")
    ids_csv = F.array_join(F.col("pieces.ids").cast("array<string>"), ",")
    return (
        _read_texts(spark, data_dir)
        .select("doc_id", pieces)
        .select(
            "doc_id",
            F.size("pieces.ids").cast("bigint").alias("n_tokens"),
            F.sha2(ids_csv, 256).alias("ids_sha256"),
            F.sha2("pieces.decoded", 256).alias("decoded_sha256"),
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the main language of every document, with a quarter of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    profiles = language_id.learn_profiles(docs.where(~held_out))
    predictions = language_id.identify_languages(docs, profiles)
    n_languages = F.size("proportions").alias("n_languages")
    return predictions.select("doc_id", held_out, "lang_pred", "score", n_languages)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of == fold).alias("held_out")
