from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from burdenhouse.llm import queries
from burdenhouse.operators.staging import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    write_corpus,
)


def test_each_stage_drops_only_targeted_documents(spark, tmp_path):
    clean = {
        n: f"{generate_text(n, 60)}\n{generate_text(-n, 60)}" for n in range(100, 130)
    }
    noisy = {
        n: generate_text(n, 60).upper().replace(" ", "!! ") for n in range(200, 210)
    }
    injected = {
        300: clean[100],
        301: f"{clean[101].splitlines()[0]}\n{generate_text('own', 60)}",
        # Same words with different line breaks, which only document-level deduplication detects.
        302: "".join(w + " \n"[n % 9 == 8] for n, w in enumerate(clean[102].split())),
        303: f"{generate_text('before', 40)} {generate_text('item', 25)} {generate_text('after', 40)}",
    }
    corpus_dir = write_corpus(
        tmp_path,
        labels=[
            dict(doc_id=n, quality=int(n not in noisy))
            for n in (*clean, *noisy, *range(12))
        ],
        benchmark=[dict(item_id=0, text=generate_text("item", 25))],
    )
    rows = [
        (n, text, "ab"[n % 2]) for n, text in (clean | noisy | injected).items()
    ] + EDGE_CASE_DOCUMENTS
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = documents(spark, rows, clashing=True)
        output_df = materialize(stage(spark, input_df, corpus_dir))
        assert output_df.columns == [
            *input_df.columns,
            *["copy"] * (name == "source_mix"),
        ]
        input_rows, rows = rows, [
            (row.doc_id, row.text, row.source) for row in output_df.collect()
        ]
        dropped_ids[name] = {row[0] for row in input_rows} - {row[0] for row in rows}
    assert list(dropped_ids.values())[:4] == [set(noisy), {300, 11}, {302, 2, 3}, {303}]
    assert (301, generate_text("own", 60), "b") in input_rows
    assert set(rows) <= set(input_rows) and len(set(rows)) < len(rows)


def test_each_stage_releases_memory_before_processing(spark, monkeypatch):
    def interrupt(session):
        raise InterruptedError

    monkeypatch.setattr(corpus_pipeline, "return_freed_memory", interrupt)
    for _, stage in corpus_pipeline.STAGES:
        with pytest.raises(InterruptedError):
            stage(spark, None, None)


def test_pipeline_handles_edge_case_rows(spark, odd_corpus):
    rows = corpus_pipeline.run(spark, odd_corpus).collect()
    assert rows and all(row.n_chars == len(row.text) for row in rows if row.text)
    assert not {None, 11} & {row.doc_id for row in rows}


def test_empty_input_returns_empty_results(spark, empty_corpus):
    jobs = [
        corpus_pipeline.run,
        queries.token_counts,
        queries.license_scan,
        queries.source_mix,
        queries.language_model_scores,
        queries.quality_scores,
        queries.benchmark_leaks,
        queries.url_verdicts,
        queries.near_duplicates,
        queries.deduplicated_lines,
        queries.host_quality,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(lambda job: job(spark.newSession(), empty_corpus).collect(), jobs)
        )
