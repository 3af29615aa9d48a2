"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators also use.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "doc",
        "digest",
        "place",
        "size",
        "words",
        "score",
        "spans",
        "count",
        "id",
    ),
    *("name", "label", "posting", "token_ids", "payload", "_metadata", "_salt"),
)


def words(seed: int, num_words: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return ["".join(rng.choices("ghijklmnopqrstuvw", k=6)) for _ in range(num_words)]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def apply_random_edits(
    original_words: Sequence[str], num_edits: int, rng: random.Random
) -> str:
    """Randomly replace, insert or delete words and return the resulting text."""
    result = list(original_words)
    for _ in range(num_edits):
        pos = rng.randrange(len(result) + 1)
        result[pos : pos + rng.randrange(2)] = rng.sample("abcdef", rng.randrange(2))
    return " ".join(result)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' columns."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return spark.createDataFrame(list(rows), schema).withColumns(extra_columns)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def same(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
