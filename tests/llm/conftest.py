"""Fixtures for the text operators."""

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from driftline.llm.queries import BPE_FILE
from driftline.llm.tokens import tokenizer_path


@pytest.fixture(scope="session")
def sample_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


@pytest.fixture(scope="session")
def sample_labels(data_dir):
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def corpus_sql(data_dir, sample_texts):
    """Return a function that runs DuckDB SQL on the sample corpus and fetches the rows as dicts."""
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    folds = [
        {"doc_id": doc_id, "held_out": zlib.crc32(str(doc_id).encode()) % 7 == 2}
        for doc_id in sample_texts
    ]
    connection.register("folds", pa.Table.from_pylist(folds))

    def fetch_rows(statement):
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]

    return fetch_rows


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that computes reference token ids by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path(BPE_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
