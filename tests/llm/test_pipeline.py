"""Tests for the corpus pipeline and behaviour shared by all text queries, using a synthetic corpus."""

from collections import Counter

import pytest

import corpus_pipeline
from driftline.llm import queries
from driftline.runtime import stage_to_parquet
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    write_corpus_dir,
    generate_paragraphs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    capture_executed_plans,
    simulate_executor_loss,
    collect_records,
)

RESULT_COLUMNS = {
    queries.pairwise_quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int,strength:double",
    queries.compression_band_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean,reason:string,ratio:double,"
    "n_chunks:bigint,n_repetitive_chunks:bigint,n_incompressible_chunks:bigint",
    queries.best_two_fit_packing: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
    "sequence_id:bigint,offset:bigint",
    queries.license_scan: "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
    "base_labels:string,labels:string,score:double",
    queries.suffix_tree_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
    "base_score:double,score:double",
    queries.benchmark_contamination: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,"
    "contaminated:boolean",
    queries.winnowed_line_dedup: "doc_id:bigint,n_removed_lines:bigint,text:string",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.word_piece_counts: "doc_id:bigint,n_words:bigint,n_tokens:bigint,n_unknown:bigint",
    queries.token_record_files: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
}
RESULT_COLUMNS[corpus_pipeline.run] = RESULT_COLUMNS[queries.best_two_fit_packing]

BENCHMARK_ITEM = generate_text("item", 40)
CLEAN_DOCS = {n: generate_paragraphs(n, 1 + n % 5) for n in range(100, 160)}
LOW_QUALITY_DOCS = {
    n: generate_paragraphs(n, 1 + n % 5).replace(" ", "$$$ ") for n in range(200, 220)
}
INJECTED_DOCS = {
    300: CLEAN_DOCS[101],
    301: f"{generate_paragraphs('own', 2)}\n{CLEAN_DOCS[102]}",
    302: CLEAN_DOCS[103].replace("\n", " "),
    303: f"{generate_paragraphs('leak', 3)} {BENCHMARK_ITEM}",
}
LABELS = [(n, 1) for n in list(CLEAN_DOCS)[:40]] + [
    (n, 0) for n in list(LOW_QUALITY_DOCS)[:14]
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_corpus_dir(
        tmp_path_factory.mktemp("corpus"),
        (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
        LABELS,
        [(1, BENCHMARK_ITEM)],
    )


def run_stages(spark, docs_df, corpus_dir):
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = stage_to_parquet(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes or name == "best_fit_packing"
        yield collect_records(docs_df)


def test_each_stage_removes_expected_content_despite_executor_loss(
    spark, folder, plain_ids
):
    with simulate_executor_loss(spark):
        *stage_outputs, pieces = run_stages(
            spark, queries.read_corpus_table(spark, folder), folder
        )
    texts_by_stage = [
        {row["doc_id"]: row["text"] for row in rows} for rows in stage_outputs
    ]
    line_deduped_docs = {301: generate_paragraphs("own", 2)}
    assert texts_by_stage == [
        CLEAN_DOCS | INJECTED_DOCS,
        CLEAN_DOCS
        | line_deduped_docs
        | {302: INJECTED_DOCS[302], 303: INJECTED_DOCS[303]},
        CLEAN_DOCS | line_deduped_docs | {303: INJECTED_DOCS[303]},
        CLEAN_DOCS | line_deduped_docs,
    ]
    assert all(
        row["n_chars"] == len(row["text"]) for rows in stage_outputs for row in rows
    )
    expected_lengths = {
        doc_id: len(plain_ids(text)) + 1 for doc_id, text in texts_by_stage[-1].items()
    }
    assert {row["doc_id"]: row["length"] for row in pieces} == expected_lengths
    assert {
        row["doc_id"]: row["length"]
        for row in collect_records(corpus_pipeline.run(spark, folder))
    } == expected_lengths


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    corpus_dir = write_corpus_dir(
        tmp_path, EDGE_CASE_ROWS, [(None, None), (1, None)], [(None, None)]
    )
    *stage_outputs, pieces = run_stages(
        spark,
        with_conflicting_columns(queries.read_corpus_table(spark, corpus_dir)),
        corpus_dir,
    )
    expected = {
        (doc_id, text) for doc_id, text in EDGE_CASE_ROWS if (text or "").strip()
    }
    assert Counter(
        (row["doc_id"], row["text"]) for row in stage_outputs[-1]
    ) == Counter(expected)
    assert_input_columns_preserved(stage_outputs[-1])
    assert Counter(row["doc_id"] for row in pieces if row["piece"] == 0) == Counter(
        doc_id for doc_id, _ in expected
    )


@pytest.mark.parametrize("query", RESULT_COLUMNS)
def test_empty_input_returns_empty_result_with_expected_schema(spark, tmp_path, query):
    result_df = query(spark, write_corpus_dir(tmp_path))
    assert (
        result_df.schema.simpleString() == f"struct<{RESULT_COLUMNS[query]}>"
        and not result_df.collect()
    )


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.winnowed_line_dedup]
)
def test_decontamination_and_line_dedup_use_broadcast_joins_without_python_udfs(
    spark, folder, query
):
    plans = "\n".join(capture_executed_plans(spark, lambda: query(spark, folder)))
    assert "BroadcastHashJoin" in plans
    assert not any(
        node in plans
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.compression_band_verdicts,
        queries.license_scan,
        queries.word_piece_counts,
    ],
)
def test_metrics_use_single_udf_pass_with_column_pruning_and_no_shuffle(
    spark, folder, query
):
    (plan,) = capture_executed_plans(
        spark, lambda: query(spark, folder).where("n_words > 3")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
