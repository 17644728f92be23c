"""Small synthetic corpora for tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "identity version count rank key length hash line lines dropped node root first stays digest score label words "
    "offset size shingle weight item_id tile start bucket position task ids metadata licenses section part"
).split()


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with extra columns that conflict with internal column names."""
    return with_conflicting_columns(create_df(spark, "doc_id long, text string", *rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def generate_words(rng: Random, num_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(
    rng: Random, words: list[str], num_edits: int, vocabulary: int = 5000
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), vocabulary
        )
    return words


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, null and extreme ids, a duplicate row and an id with two texts."""
    rng = Random(7)
    duplicate_text = " ".join(generate_words(rng, 40))
    return [
        (-(2**63), None),
        (-5, ""),
        (-4, " \t\r\n "),
        (-3, "\n".join(" ".join(generate_words(rng, 50)) for _ in range(1600))),
        (-2, duplicate_text),
        (-2, duplicate_text),
        (-2, " ".join(generate_words(rng, 40))),
        (None, duplicate_text),
        (None, None),
        (2**63 - 1, f"Grüße aus 東京 🙂 \x00 {duplicate_text}"),
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sorted as :func:`tests.support.tuples` sorts."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
