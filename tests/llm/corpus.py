"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quotemill.session import create_small_frame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "document_key",
    "bytes",
    "spans",
    "kept",
    "score",
    "ids",
    "length",
    "shard",
    "node",
    "lot",
    "record",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "word",
    "two words",
    "\x00\x00 \U0001f600 ǅ İ ß  x",
    "a\r\nb\n\n",
]


def make_df(spark, rows, schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions with operator internals."""
    df = create_small_frame(spark, rows, schema)
    return df.withColumns(
        {name: lit("other") for name in CONFLICTING_COLUMNS if name not in df.columns}
    ).repartition(3)


def documents(spark, rows) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def collect_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def words(rng: random.Random, count: int) -> list[str]:
    syllables = [
        "ka",
        "lo",
        "mi",
        "nu",
        "pe",
        "ré",
        "so",
        "tü",
        "vi",
        "za",
        "ban",
        "dor",
        "fel",
        "gri",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(words(rng, rng.randint(5, 12))).capitalize() + "."
        for _ in range(num_sentences)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = words(rng, 1)[0]
    return " ".join(tokens)
