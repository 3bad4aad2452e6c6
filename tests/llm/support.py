"""Test helpers and small corpora built from a synthetic vocabulary."""

import random
import re
import string
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

VOCABULARY = [
    "".join(parts) for parts in product("bdfgklmnprst", "aeiou", "lmnrs", "aeiou")
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "\u00a0\u2028",
    "É é\x00 \U0001f331",
    "\ufeffa b",
]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "_work",
    "_WORK_",
    "row",
    "id",
    "version",
    "count",
    "place",
    "leaves",
    "a.b",
)

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").translate(_LOWER_ASCII)


def random_words(seed, count):
    return random.Random(seed).choices(VOCABULARY, k=count)


def random_prose(seed, word_count):
    """Generate random text with one ten-word sentence per line."""
    words = random_words(seed, word_count)
    return "\n".join(
        f"{' '.join(words[i : i + 10]).capitalize()}." for i in range(0, word_count, 10)
    )


def create_df(spark, schema, rows):
    column_names = [field.split()[0] for field in schema.split(", ")]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)) or [[]] * len(column_names), column_names), schema
    )


def create_documents(spark, texts):
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return create_df(spark, "doc_id LONG, text STRING", list(enumerate(texts)))


def with_conflicting_columns(df, *extra_columns):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def create_edge_case_documents(spark):
    """Create documents with edge-case texts, a duplicate row, a null id and conflicting columns."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, random_prose(0, 40))]
    return with_conflicting_columns(create_df(spark, "doc_id LONG, text STRING", rows))


def assert_rows_pass_through(input_df, output_df):
    """Assert that the leading columns of ``output_df`` match ``input_df``, including duplicates."""
    num_columns = len(input_df.columns)
    assert output_df.columns[:num_columns] == input_df.columns
    sorted_rows = (
        sorted(repr(row[:num_columns]) for row in df.collect())
        for df in (input_df, output_df)
    )
    assert next(sorted_rows) == next(sorted_rows)


def read_table_rows(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def query_rows(data_dir, query):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.sql(query).fetchall()
