"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from tests.support.rows import create_df

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "_key _lane _place bucket class_id component copy draw edit fold holder key node owned piece "
    "rank rate row rule score target weight words"
).split()

# Null and duplicate ids, null and empty texts, and an exact duplicate row.
EDGE_CASE_ROWS = [
    (None, "a text without an id"),
    (900, None),
    (901, ""),
    (902, " \n\t"),
    (903, "twice"),
]
EDGE_CASE_ROWS += [(903, "twice"), (None, None)]


def generate_words(seed: object, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    syllables = ["an", "be", "ko", "lu", "mi", "nä", "or", "pe", "ri", "su", "ta", "vo"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def create_df_from_tuples(
    spark: SparkSession, schema: str, rows: list[tuple]
) -> DataFrame:
    struct_type = DataType.fromDDL(schema)
    return create_df(
        spark, struct_type, [dict(zip(struct_type.names, row)) for row in rows]
    )


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return create_df_from_tuples(spark, "doc_id long, text string, source string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]]
    )


def to_sorted_tuples(rows: DataFrame | list) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_efficient_jvm_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(df)
    )
