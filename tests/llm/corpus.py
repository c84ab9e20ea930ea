"""Small test corpora. All texts, names and numbers are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from vaxlake.llm import sql

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One",
    "two words",
    "  spaced \n\n out\ttext  ",
    "no break and\u0085wide 　 spaces   \n",
    "Émile émile ΟΔΟΣ Straße İstanbul é ́x 😀😀 漢字かな ﻿mark",
    "nul\x00byte \x1c\x1f control",
    "it's they'll I'M 'd 1234567 3.14 a_b ... !?",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|endoftext|>\n<|ENDOFTEXT|> <|endoftext",
    "x" * 3000 + " " + "é" * 100,
    "line\nline\n\n \n \nline \nline\r\nline",
]

# Names of the operators' output and intermediate columns, used to test for name collisions.
CONFLICTING_COLUMNS = """anchor before block copies copy count digest domain end found label leaks measures
    n_tokens n_words name part plan rate row shard size slot spans start target kept
    _group _position _salt _slice""".split()


def split_into_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed, n_words, vocabulary=5000):
    """Generate random words. Texts with different seeds share no long passages."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubdklm")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def replace_words(text, *positions, tag="edit"):
    words = text.split()
    for position in positions:
        words[position] = f"{tag}{position}"
    return " ".join(words)


def to_arrow_table(rows, schema=DOCUMENT_SCHEMA):
    """Build a table from tuples of the leading columns, or bare texts with their index as the ID."""
    tuples = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in tuples], schema
    )


def make_df(spark, rows, schema=DOCUMENT_SCHEMA, clashing=False):
    table = to_arrow_table(rows, schema)
    for name in [*CONFLICTING_COLUMNS, "odd.name"] * clashing:
        table = table.append_column(
            name, pa.array(["theirs"] * len(table), pa.string())
        )
    return spark.createDataFrame(table).repartition(3)


def write_corpus(folder, documents, benchmark_items=()):
    pq.write_table(documents, Path(folder, "documents.parquet"))
    pq.write_table(
        to_arrow_table(benchmark_items, ITEM_SCHEMA), Path(folder, "benchmark.parquet")
    )
    return str(folder)


def stated(data_dir, query_name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql.load_query_sql(query_name)).to_arrow_table()
