"""Generate counterfactual sentences by swapping identity terms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Neutral English identity terms. Terms in the same group can be substituted for one another.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys", "gays", "lesbians"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "hispanic", "latino", "arab", "indigenous"),
    ("african", "european", "american", "mexican", "chinese", "indian"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)


def generate_counterfactuals(
    texts: DataFrame, term_groups: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Return ``sentence, swapped`` for each identity term in each sentence of the ``text`` column.

    Sentences are lowercased. Each term is replaced with another from its group, chosen
    deterministically from the sentence hash. Terms must be plain lowercase words.
    """
    alternatives = {
        term: [t for t in group if t != term] for group in term_groups for term in group
    }
    alternatives_map = F.create_map(
        *(F.lit(part) for entry in alternatives.items() if entry[1] for part in entry)
    )
    any_term_pattern = F.lit(rf"\b({'|'.join(alternatives)})\b")
    sentences = F.split(F.lower("text"), r"(?<=[.!?])\s+|\n")
    replacement = F.get("others", F.pmod(F.hash("sentence"), F.size("others")))
    term_pattern = F.concat(F.lit(r"\b"), "term", F.lit(r"\b"))
    return (
        texts.select(F.explode(sentences).alias("sentence"))
        .withColumn(
            "term",
            F.explode(
                F.array_distinct(F.regexp_extract_all("sentence", any_term_pattern))
            ),
        )
        .withColumn(
            "others",
            F.try_element_at(
                alternatives_map.cast("map<string, array<string>>"), "term"
            ),
        )
        .where("others IS NOT NULL")
        .select(
            "sentence",
            F.regexp_replace("sentence", term_pattern, replacement).alias("swapped"),
        )
    )
