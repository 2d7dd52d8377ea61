"""Sample documents and test helpers. All texts, credentials and insults in these tests are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LONG_TEXT = " ".join(f"w{i % 9973}x{i % 17}" for i in range(300_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï 😀 çödé   x\x00y",
    "twice the same",
    "twice the same",
    LONG_TEXT,
]


def make_docs(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame from `texts`, numbered from 0 unless `ids` is given."""
    texts = pa.array(texts, pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> list:
    """Collect `columns` ordered by `key`, as plain values for one column or as tuples for several."""
    table = (
        df.select(key, *(column for column in columns if column != key))
        .toArrow()
        .sort_by(key)
    )
    values = [table[column].to_pylist() for column in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))


def random_words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate a reproducible list of random synthetic words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
