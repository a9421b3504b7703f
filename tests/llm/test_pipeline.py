"""Test the corpus pipeline, checking each stage against the previous stage's output."""

import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from spanbook.llm import queries
from spanbook.sources.scratch import materialise
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    compute_expected_near_duplicates,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
    words,
)
from tests.support import assert_same_rows, collect_tuples


def test_each_stage_produces_expected_output(spark, sample_tables):
    clean = generate_text("clean", 300)
    injected = [
        clean,
        clean,
        apply_random_edits(clean, 0, 2),
        "too short",
        "spam### " * 99,
        generate_text("own", 300),
    ]
    rows = [*load_sample_documents(sample_tables), *make_edge_case_documents()]
    rows += [(5000 + i, text, "src0") for i, text in enumerate(injected)]
    docs_df = input_df = documents(spark, rows)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialise(stage(spark, docs_df, sample_tables.folder))
        assert docs_df.columns == input_df.columns
        stage_outputs.append(collect_tuples(docs_df.select("doc_id", "text", "source")))
    filtered, exact_deduped, near_deduped, mixed = stage_outputs

    def get_injected_indices(output):
        return sorted(row[0] - 5000 for row in output if row[1] in injected)

    assert [get_injected_indices(output) for output in stage_outputs[:3]] == [
        [0, 1, 2, 5],
        [1, 2, 5],
        [1, 5],
    ]
    assert sorted(row[1] for row in exact_deduped) == sorted(
        {row[1] for row in filtered}
    )
    expected_dedup = compute_expected_near_duplicates(exact_deduped, 5, 80)
    assert_same_rows(
        near_deduped,
        [row for row, result in zip(exact_deduped, expected_dedup) if result[3]],
    )

    n_words = [
        sum(len(words(row[1])) for row in output) for output in (near_deduped, mixed)
    ]
    assert n_words[1] == pytest.approx(n_words[0], abs=12)
    assert max(Counter(mixed).values()) == 3 and set(near_deduped) - set(mixed)

    packed_df = corpus_pipeline.pack(spark, docs_df, sample_tables.folder)
    assert_same_rows(
        packed_df.filter("start = 0").select("doc_id"), [row[:1] for row in mixed]
    )


def test_low_quality_corpus_returns_no_rows(spark, tmp_path):
    low_quality_df = documents(spark, [(1, "junk", "a"), (2, None, None)])
    low_quality_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_mix_updates_n_chars(spark, sample_tables):
    docs_df = queries.read_corpus_table(spark, sample_tables.folder, "documents")
    mixed_df = corpus_pipeline.mix(spark, docs_df, sample_tables.folder)
    assert mixed_df.dtypes == docs_df.dtypes
    assert all(row.n_chars == len(row.text) for row in mixed_df.collect())


def test_pipeline_runs_without_library_installed_on_workers(
    sample_tables, tmp_path, monkeypatch
):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline
from spanbook.session import local_session
assert corpus_pipeline.run(local_session(4), {sample_tables.folder!r}).collect()
"""
    monkeypatch.delenv("PYTHONPATH", raising=False)
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=600
    )
