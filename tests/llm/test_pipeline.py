"""Tests for each stage of the corpus pipeline. The secret used here is a dummy value."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from lakeferry.llm import frames
from lakeferry.llm.queries import read_table
from tests.llm.corpus import (
    replace_words,
    write_documents_table,
    numbered,
    edge_case_docs,
    generate_text,
)
from tests.support import bag, explain_plan, collect_tuples

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_docs = numbered(generate_text(seed, 150) for seed in range(40))
    secret_doc = (
        40,
        f"{generate_text(40, 80)} password=made-up-0 {generate_text(41, 80)}",
    )
    duplicates = [(50, clean_docs[0][1]), (51, replace_words(clean_docs[1][1], 0, 1))]
    low_quality_docs = numbered(
        [None, "short", generate_text(60, 90).replace(" ", "### ")], 60
    )
    folder = write_documents_table(
        spark, [*clean_docs, secret_doc, *duplicates, *low_quality_docs], tmp_path
    )
    results = [read_table(spark, folder)]
    for name, stage in corpus_pipeline.STAGES:
        results.append(frames.store(stage(spark, results[-1], folder), name))
    raw_df, filtered_df, deduped_df, redacted_df, mixed_df, packed_df = results

    assert all(result.dtypes == raw_df.dtypes for result in results[:-1])
    assert bag(filtered_df, "doc_id", "text") == bag(
        [*clean_docs, secret_doc, *duplicates]
    )
    assert bag(deduped_df, "doc_id", "text") == bag([*clean_docs, secret_doc])
    expected_redacted = [
        *clean_docs,
        (40, secret_doc[1].replace("password=made-up-0", "[SECRET]")),
    ]
    assert bag(redacted_df, "doc_id", "text", "n_chars") == bag(
        (*doc, len(doc[1])) for doc in expected_redacted
    )
    assert 10 < mixed_df.count() < 31 and not bag(mixed_df) - bag(redacted_df)
    assert set(collect_tuples(packed_df, "doc_id")) == set(
        collect_tuples(mixed_df, "doc_id")
    )
    assert bag(corpus_pipeline.run(spark, folder)) == bag(packed_df)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name):
    folder = write_documents_table(spark, edge_case_docs(), tmp_path)
    docs_df = read_table(spark, folder)
    assert set(collect_tuples(STAGES[name](spark, docs_df, folder), "doc_id")) <= set(
        collect_tuples(docs_df, "doc_id")
    )
    assert STAGES[name](spark, docs_df.where(lit(False)), folder).isEmpty()


@pytest.mark.parametrize("name", ["quality_rules", "secret_scan", "source_mixing"])
def test_native_stages_do_not_run_python_on_executors(
    spark, sample_folder, monkeypatch, name
):
    plans, original_store = [], frames.store

    def record_and_store(df, purpose):
        plans.append(explain_plan(df))
        return original_store(df, purpose)

    monkeypatch.setattr(frames, "store", record_and_store)
    plans.append(
        explain_plan(
            STAGES[name](spark, read_table(spark, sample_folder), sample_folder)
        )
    )
    assert len(plans) > 1 and not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian", "".join(plans)
    )
