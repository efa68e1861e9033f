"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """score size signature digest component other toxic luck shard findings clauses rule
    words kept count rows row part host page cell bucket speaker place start rank""".split()


def random_text(
    rng: Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate `num_words` random words separated by spaces."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in `text` with random words."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must neither read nor fail on."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with conflicting columns and up to three partitions."""
    return with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA).coalesce(3))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
