"""Small synthetic corpora for tests."""

import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from driftline.runtime import create_literal_dataframe

_SYLLABLES = "ka lo mi ne su ta ri vo che an el or is ud ba fe".split()
_WORDS = [
    a + b + c for a in _SYLLABLES for b in ("", *_SYLLABLES) for c in ("", *_SYLLABLES)
]
_WEIGHTS = [
    1 / rank for rank in random.Random(0).sample(range(5, len(_WORDS) + 5), len(_WORDS))
]

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *"key doc row size count salt salts n first words word window hash length at fingerprint copies stays".split(),
    *"ids start offset n_words n_tokens Score kept strength matches labels removed_lines hit_words origin".split(),
    "odd.name",
)


def generate_text(seed, n_words):
    return " ".join(random.Random(seed).choices(_WORDS, _WEIGHTS, k=n_words))


def generate_paragraphs(seed, n_paragraphs, words_per_paragraph=60):
    return "\n".join(
        generate_text(f"{seed}/{i}", words_per_paragraph) for i in range(n_paragraphs)
    )


LONG_TEXT = generate_paragraphs("long", 1200)

EDGE_CASE_ROWS = [
    (1, generate_paragraphs(1, 3)),
    (2, None),
    (3, ""),
    (4, " \t\r\n\x0b\x0c "),
    (None, generate_paragraphs("no id", 2)),
    (None, None),
    (5, generate_paragraphs("repeated", 2)),
    (5, generate_paragraphs("repeated", 2)),
    (6, generate_paragraphs("one id", 1)),
    (6, generate_paragraphs("two texts", 1)),
    (-7, "ÉTÉ Straße İ K 漢字 🙂 a b c \x00\x1c <|endoftext|> it's"),
    (2**63 - 1, "One"),
    (8, LONG_TEXT),
]


def make_documents_df(spark, rows):
    return create_literal_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_documents_df(spark):
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


def assert_input_columns_preserved(rows, *overwritten_columns):
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in overwritten_columns
    ]
    assert rows and all(
        row[name] == "mine" for row in rows for name in preserved_columns
    )


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def write_corpus_dir(output_dir, docs=(), labels=(), benchmark=()):
    """Write the corpus Parquet tables from rows of (doc_id, text), (doc_id, quality) and (item_id, text)."""
    document_rows = [
        (doc_id, text, "xx", None, text and len(text) or 0) for doc_id, text in docs
    ]
    tables = {
        "documents": (
            document_rows,
            {
                "doc_id": "int64",
                "text": "utf8",
                "lang": "utf8",
                "source": "utf8",
                "n_chars": "int64",
            },
        ),
        "labels": (labels, {"doc_id": "int64", "quality": "int32"}),
        "benchmark": (benchmark, {"item_id": "int64", "text": "utf8"}),
    }
    for name, (rows, column_types) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows],
            pa.schema(column_types.items()),
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
