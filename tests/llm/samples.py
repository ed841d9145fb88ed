"""Small synthetic corpora and helpers for testing the text operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Doc = tuple[int | None, str | None]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a reproducible text of random alphabetic words."""
    rng = random.Random(seed)
    return " ".join(
        "w" + "".join("abcdefghij"[int(d)] for d in str(rng.randrange(vocabulary)))
        for _ in range(n_words)
    )


# Nulls, empty and blank texts, unusual whitespace and Unicode, extreme ids, duplicate rows and a very long text.
EDGE_CASE_DOCS: list[Doc] = [
    (-(2**63), None),
    (-7, ""),
    (-6, " \t\r\n\x0b\x0c "),
    (-5, "\n\n"),
    (-4, "One"),
    (-3, " ONE\n"),
    (
        -2,
        "Élan élan ÉLAN İstanbul no break\x1cor\x85here \U0001f600 \x00 </s> <unk> ▁ ▁▁x",
    ),
    (
        -1,
        "A row that comes twice, word for word.\r\n  A row that comes twice, word for word.",
    ),
    (
        -1,
        "A row that comes twice, word for word.\r\n  A row that comes twice, word for word.",
    ),
    (None, "A row without an id, but with a text of its own."),
    (2**63 - 1, "\n".join(random_text(line, 300) for line in range(200))),
]


def table(spark: SparkSession, rows: Sequence[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame with up to three partitions from rows and a DDL schema."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    columns = {
        name: [row[position] for row in rows]
        for position, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.Table.from_pydict(columns, schema), ddl).coalesce(3)


def create_corpus_df(
    spark: SparkSession, docs: Sequence[Doc], *extra_columns: str
) -> DataFrame:
    """Create a documents DataFrame, adding ``extra_columns`` to test operators for column name collisions."""
    return table(spark, docs, "doc_id bigint, text string").withColumns(
        {name: lit("extra") for name in extra_columns}
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as :func:`tests.support.collect_sorted_rows`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
