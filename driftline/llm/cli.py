"""Command-line interface with one subcommand per text operator, each publishing its result as a release.

The input is a Parquet table with ``doc_id`` and ``text``, or the output path of a subcommand that produces
documents, so the steps of a corpus build can be chained and rerun individually.
"""

from __future__ import annotations

import argparse
import sys
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from driftline.errors import InputError
from driftline.llm import (
    compression_bands,
    decontamination,
    line_dedup,
    packing,
    quality_ranking,
    records,
    simhash,
)
from driftline.llm.corpus import unpack_document
from driftline.llm.licenses import with_licenses
from driftline.llm.suffix_tree import SuffixTree
from driftline.llm.token_counts import read_vocabulary, with_token_counts
from driftline.llm.tokens import Encoder
from driftline.runtime import scratch_scope, session_builder
from driftline.sources.releases import Output, Release, find_published_release
from driftline.sources.tables import read_table

DOCUMENTS = "documents"

_OPTIONS = {
    "input": {
        "required": True,
        "help": "table of documents, or output location of an earlier step",
    },
    "output": {"required": True, "help": "location to publish to"},
    "labels": {"help": "table of doc_id and quality (0 or 1)"},
    "pairs": {
        "help": "table of winner and loser ids, in place of --labels; it needs --reject-share"
    },
    "reject-share": {
        "type": float,
        "help": "share to reject; by default, the one that the labels lead to expect",
    },
    "run-lines": {
        "type": int,
        "default": line_dedup.RUN_LINES,
        "help": "lines that make a run",
    },
    "run-words": {
        "type": int,
        "default": line_dedup.RUN_WORDS,
        "help": "words that make fewer lines a run",
    },
    "shingle-words": {
        "type": int,
        "default": simhash.SHINGLE_WORDS,
        "help": "words in a shingle",
    },
    "max-distance": {
        "type": int,
        "default": simhash.MAX_DISTANCE,
        "help": "bits in which near duplicates may differ",
    },
    "benchmark": {"required": True, "help": "table of item_id and text"},
    "window-words": {
        "type": int,
        "default": decontamination.WINDOW_WORDS,
        "help": "words in a benchmark window",
    },
    "cut-spans": {
        "action": "store_true",
        "help": "cut the hit words out instead of dropping documents",
    },
    "train": {"help": "documents to learn from; by default, the input"},
    "vocabulary": {
        "required": True,
        "help": "file with a word piece on each line, or a SentencePiece model",
    },
    "tokenizer": {"required": True, "help": "JSON file of the tokenizers library"},
    "end-id": {
        "type": int,
        "required": True,
        "help": "token id that ends each document",
    },
    "capacity": {
        "type": int,
        "default": packing.CAPACITY,
        "help": "tokens in a sequence",
    },
}


def _read_table(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    return read_table(spark, path, StructType.fromDDL(schema_ddl))


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    release = find_published_release(spark, path, DOCUMENTS, DOCUMENTS)
    return _read_table(
        spark,
        release.path(DOCUMENTS) if release else path,
        "doc_id bigint, text string",
    )


def filter_quality(docs: DataFrame, args: Namespace, release: Release) -> None:
    """Train a quality ranker on labels or preference pairs and keep the documents that score above a quantile."""
    if args.labels and not args.pairs:
        ranker = quality_ranking.fit_to_labels(
            docs, _read_table(release.spark, args.labels, "doc_id bigint")
        )
    elif args.pairs and not args.labels and args.reject_share is not None:
        pairs = _read_table(release.spark, args.pairs, "winner bigint, loser bigint")
        ranker = quality_ranking.fit_to_preferences(docs, pairs)
    else:
        raise InputError("Name either --labels, or --pairs and --reject-share")
    release.write(
        DOCUMENTS, quality_ranking.filter_by_quality(docs, ranker, args.reject_share)
    )


def filter_compression(docs: DataFrame, args: Namespace, release: Release) -> None:
    """Drop short, repetitive and incompressible documents using compression bands fitted to the input."""
    nested_docs = docs.selectExpr("text", "struct(*) AS doc")
    flagged_docs = compression_bands.with_quality_rules(
        nested_docs, compression_bands.fit_bands(docs)
    )
    release.write(DOCUMENTS, unpack_document(flagged_docs.filter("kept")))


def dedup_lines(docs: DataFrame, args: Namespace, release: Release) -> None:
    """Remove repeated runs of lines, keeping the first occurrence, and drop documents left empty."""
    release.write(
        DOCUMENTS, line_dedup.drop_repeated_lines(docs, args.run_lines, args.run_words)
    )


def dedup_documents(docs: DataFrame, args: Namespace, release: Release) -> None:
    """Keep one document from each group of SimHash near-duplicates."""
    release.write(
        DOCUMENTS,
        simhash.drop_near_duplicates(docs, args.shingle_words, args.max_distance),
    )


def decontaminate(docs: DataFrame, args: Namespace, release: Release) -> None:
    """Drop documents contaminated with benchmark text, or remove only the matching spans."""
    clean = (
        decontamination.remove_benchmark_spans
        if args.cut_spans
        else decontamination.drop_contaminated
    )
    release.write(
        DOCUMENTS,
        clean(
            docs,
            _read_table(release.spark, args.benchmark, "text string"),
            args.window_words,
        ),
    )


def scan_licenses(docs: DataFrame, args: Namespace, release: Release) -> None:
    """Annotate each document with the licences it mentions or quotes."""
    release.write(DOCUMENTS, with_licenses(docs))


def count_tokens(docs: DataFrame, args: Namespace, release: Release) -> None:
    """Annotate each document with its token count, using greedy word-piece tokenisation."""
    release.write(DOCUMENTS, with_token_counts(docs, read_vocabulary(args.vocabulary)))


def score_language(docs: DataFrame, args: Namespace, release: Release) -> None:
    """Train a suffix-tree language model and publish each document's log10 probability as 'scores'."""
    tree = SuffixTree.learn(
        _read_documents(release.spark, args.train) if args.train else docs
    )
    release.write("scores", tree.score(docs))


def pack(docs: DataFrame, args: Namespace, release: Release) -> None:
    """Tokenise the documents and publish them as packed training 'sequences'."""
    encoder = Encoder.from_file(args.tokenizer, args.end_id)
    release.write("sequences", packing.pack_documents(docs, encoder, args.capacity))


def write_records(docs: DataFrame, args: Namespace, release: Release) -> None:
    """Tokenise the documents and publish them as 'tokens', binary records with an offset index."""
    records.write_records(
        docs, release.path("tokens"), Encoder.from_file(args.tokenizer, args.end_id)
    )


_COMMANDS = {
    filter_quality: ("labels", "pairs", "reject-share"),
    filter_compression: (),
    dedup_lines: ("run-lines", "run-words"),
    dedup_documents: ("shingle-words", "max-distance"),
    decontaminate: ("benchmark", "window-words", "cut-spans"),
    scan_licenses: (),
    count_tokens: ("vocabulary",),
    score_language: ("train",),
    pack: ("tokenizer", "end-id", "capacity"),
    write_records: ("tokenizer", "end-id"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="driftline.llm", description="Prepare text for language models on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for job, options in _COMMANDS.items():
        subcommand = subcommands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        for name in ("input", *options, "output"):
            subcommand.add_argument(f"--{name}", **_OPTIONS[name])
        subcommand.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one operator, print its output path, and return the exit code (2 for invalid input)."""
    args = _build_parser().parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(f"driftline {args.job.__name__}").getOrCreate()
    )
    try:
        with scratch_scope(), Output(spark, args.output).publish() as release:
            args.job(_read_documents(spark, args.input), args, release)
    except (InputError, FileNotFoundError) as error:
        print(f"driftline: {error}", file=sys.stderr)
        return 2
    print(release.path(""))
    return 0
