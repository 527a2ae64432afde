"""Convert raw documents to token ids in five stages, materializing each as Parquet for the next."""

from pyspark.sql import DataFrame, SparkSession

from cohortmill.llm import stages
from cohortmill.llm.inputs import read_table
from cohortmill.operators.materialize import run_steps

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("line_dedup", stages.remove_repeated_lines),
    ("jaccard_join", stages.remove_near_duplicates),
    ("decontamination", stages.remove_contaminated),
    ("sentencepiece", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Stage outputs are written to the checkpoint directory, and only the last two are retained.
    """
    steps = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return run_steps(read_table(spark, sf_dir, "documents"), steps)
