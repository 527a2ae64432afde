"""Line-level deduplication across documents, using only built-in Spark functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.text import strip_white_space
from cohortmill.llm.corpus import let
from cohortmill.operators.lookup import Lookup
from cohortmill.operators.materialize import temporary_store, write_scratch


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove duplicate lines from ``text``, adding ``n_lines`` (original count) and ``n_dropped``.

    Texts are split on line feeds. The deduplication key is the line with ASCII whitespace trimmed
    and A-Z lowercased. If a key has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents, its lines are kept only in the one with the largest ``doc_id``.

    Counting shuffles only 128-bit hashes and positions, and partial aggregation handles lines that
    occur in every document. Texts are shuffled only if the dropped positions are too large to
    broadcast.

    A null or empty text counts as one empty line and is returned unchanged. All rows are returned;
    rows with the same ``doc_id`` count as one document. Rows with a null ``doc_id`` do not count
    towards ``min_documents``, but still have duplicate lines removed. Other columns are preserved
    unless an added column has the same name.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64("doc_id", "text").alias("version"),
    )
    with temporary_store(docs.sparkSession) as materialize:
        lines = materialize(_hashed_lines(keyed_docs, min_length))
        duplicate_hashes = Lookup.of(
            lines.groupBy("hash")
            .agg(
                F.count_distinct("doc_id").alias("holders"),
                F.max("doc_id").alias("keeper"),
            )
            .where(F.col("holders") >= min_documents)
            .drop("holders")
        )
        lines_to_drop = Lookup.of(
            duplicate_hashes.join(lines, ["hash"])
            .where("NOT doc_id <=> keeper")
            .groupBy("id", "version")
            .agg(F.collect_set("position").alias("dropped")),
            write_scratch,
        )
    text = F.col("row.text")
    drop_positions = F.col("dropped")
    deduped_text = F.when(drop_positions.isNull(), text).otherwise(
        _remove_lines(text, drop_positions)
    )
    n_line_feeds = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    cleaned = (
        F.col("row")
        .withField("text", deduped_text)
        .withField("n_lines", F.coalesce(n_line_feeds, F.lit(0)).cast("bigint") + 1)
        .withField(
            "n_dropped",
            F.coalesce(F.array_size(drop_positions), F.lit(0)).cast("bigint"),
        )
    )
    return (
        lines_to_drop.join(keyed_docs, ["id", "version"], "left")
        .select(cleaned.alias("row"))
        .select("row.*")
    )


def _hashed_lines(keyed_docs: DataFrame, min_length: int) -> DataFrame:
    lines = F.posexplode(F.split("row.text", "\n")).alias("position", "line")
    return (
        keyed_docs.select("row.doc_id", "id", "version", lines)
        .withColumn("line", strip_white_space(F.col("line")))
        .where(F.length("line") >= min_length)
        .withColumn("hash", F.unhex(F.md5(_ascii_lower(F.col("line")))))
        .drop("line")
    )


def _ascii_lower(line: Column) -> Column:
    """Lowercase only A-Z, falling back to the slower ``translate`` if ``lower`` may change more."""
    can_use_lower = line.rlike(r"\A[\x00-\x7F\p{Ll}\p{Lo}\p{P}]*+\z")
    translated = F.translate(line, ascii_uppercase, ascii_lowercase)
    return F.when(can_use_lower, F.lower(line)).otherwise(translated)


def _remove_lines(text: Column, drop_positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_positions
        )
        return F.array_join(
            F.transform(positions, lambda position: lines[position]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
