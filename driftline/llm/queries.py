"""Run each text operator with production settings on the ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftline.llm import license_templates
from driftline.llm.compression_bands import fit_bands, with_quality_rules
from driftline.llm.corpus import in_fold
from driftline.llm.decontamination import with_contamination
from driftline.llm.licenses import with_licenses
from driftline.llm.line_dedup import with_lines_deduplicated
from driftline.llm.packing import split_into_pieces, pack
from driftline.llm.quality_ranking import Ranker, fit_to_labels, quality_scores
from driftline.llm.records import read_records, write_records
from driftline.llm.simhash import near_duplicate_groups
from driftline.llm.suffix_tree import SuffixTree
from driftline.llm.token_counts import read_vocabulary, with_token_counts
from driftline.llm.tokens import Encoder, token_id_count, tokenizer_path
from driftline.runtime import new_scratch_path
from driftline.sources.tables import read_table, table_path

BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

_REQUIRED_COLUMNS = {
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint",
    "benchmark": "text string",
}

# (number of folds, index of the fold held out from training)
_QUALITY_HOLD_OUT = (5, 0)
_LANGUAGE_HOLD_OUT = (7, 2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return read_table(
        spark, table_path(data_dir, name), StructType.fromDDL(_REQUIRED_COLUMNS[name])
    )


def fit_labelled_ranker(docs: DataFrame, data_dir: str) -> Ranker:
    """Fit a quality ranker for ``docs`` using the labels in ``data_dir``, holding out one of five folds."""
    return fit_to_labels(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
            ~in_fold(*_QUALITY_HOLD_OUT)
        ),
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Assign document pieces to 2,048-token sequences, replacing each piece's token ids with a checksum."""
    pieces = split_into_pieces(
        docs, Encoder.from_file(tokenizer_path(BPE_FILE), end_id=0)
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def pairwise_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. Use the ``held_out`` rows to evaluate the ranker."""
    docs = read_corpus_table(spark, data_dir)
    scores = quality_scores(docs, fit_labelled_ranker(docs, data_dir))
    held_out = in_fold(*_QUALITY_HOLD_OUT).alias("held_out")
    return scores.select(
        "doc_id",
        held_out,
        "score",
        F.col("kept").cast("int").alias("predicted"),
        "strength",
    )


def compression_band_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit bands to the corpus and return per-document word and compression metrics, pass flag and rejection reason."""
    text_stat_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    compression_cols = (
        "ratio",
        "n_chunks",
        "n_repetitive_chunks",
        "n_incompressible_chunks",
    )
    docs = read_corpus_table(spark, data_dir)
    quality_df = with_quality_rules(docs, fit_bands(docs))
    return quality_df.select(
        "doc_id", *text_stat_cols, "base_failed", "kept", "reason", *compression_cols
    )


def best_two_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sequence packing plan for all documents."""
    return packing_plan(read_corpus_table(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in each document. The ``base`` columns cover only name matches for MIT, Apache and GPL."""
    names = [template.name for template in license_templates.NAMES]
    licenses_df = with_licenses(read_corpus_table(spark, data_dir))
    return licenses_df.withColumn(
        "base", F.filter("matches", lambda match: match["template"].isin(names))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree and its root, trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(*_LANGUAGE_HOLD_OUT)
    tree = SuffixTree.learn(docs.filter(~held_out))
    train_tokens = F.lit(tree.train_tokens).cast("long").alias("train_tokens")
    columns = (
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return tree.score(docs).select("doc_id", *columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and summarise the matching benchmark items."""
    flagged_df = with_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def winnowed_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of three lines, or of fifty words in whole lines, keeping the first occurrence."""
    deduplicated_df = with_lines_deduplicated(read_corpus_table(spark, data_dir))
    return deduplicated_df.selectExpr(
        "doc_id", "bigint(size(removed_lines)) AS n_removed_lines", "text"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, greedy subword tokens and unknown words per document, using a public 32,000-piece vocabulary."""
    counts_df = with_token_counts(
        read_corpus_table(spark, data_dir), read_vocabulary(tokenizer_path(PIECE_FILE))
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def token_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through binary token records and return each record's token count and checksum."""
    path = new_scratch_path(spark, "token-records")
    write_records(
        read_corpus_table(spark, data_dir),
        path,
        Encoder.from_file(tokenizer_path(BPE_FILE), end_id=2),
    )
    summary_cols = token_id_count().alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    return read_records(spark, path).select("doc_id", "start", *summary_cols)
