"""Small test corpora and helpers. All text defined here is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row words start hash item node bucket component first fingerprint line line_no doomed "
    "spans term entity stratum severity kept score found length ids shard host path rule listed"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate random words. Different seeds are very unlikely to share a word sequence."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(32):x}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, random_text(1, 60)),
    (5, random_text(1, 60)),
    (6, random_text(2, 60)),
    (6, random_text(3, 60)),
    (None, random_text(4, 60)),
    (None, random_text(1, 60)),
    (None, None),
    (-7, "Ünï\u00a0çode 😀 \x00 İstanbul ΣΑΣ \ufeff\u2028 end"),
    (2**63 - 1, random_text(5, 30_000)),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal column names."""
    extra_columns = {
        name: F.lit("extra")
        for name in CLASHING_COLUMNS
        if f" {name} " not in f" {schema}"
    }
    return (
        spark.createDataFrame(list(rows), schema).coalesce(3).withColumns(extra_columns)
    )


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or ["*"]).collect()
    return Counter(map(tuple, rows))


def sample_rows(
    spark: SparkSession, sample_dir: str, table_name: str, *columns: str
) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    return list(
        to_multiset(
            spark.read.parquet(f"{sample_dir}/{table_name}.parquet"), *columns
        ).elements()
    )


def physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
