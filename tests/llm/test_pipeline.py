from __future__ import annotations

import pyarrow.parquet as pq

import corpus_pipeline
from arrears.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_words, frame, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, epoch string"


def test_each_stage_processes_previous_stage_output(spark):
    long_text = generate_text(1, 9_000)
    passage = generate_text(2, 60)
    texts = {n: generate_text(n, 400) for n in range(100, 200)} | dict(
        enumerate(EDGE_CASE_TEXTS, 20)
    )
    texts |= {
        1: long_text,
        2: replace_words(long_text, [5], "x"),
        3: f"{passage} {generate_text(3, 200)}",
    }
    texts |= {4: f"{generate_text(4, 200)} {passage}", 5: passage, 6: "spam " * 99}
    languages = ["en", None]
    sources = [None, "a", "b"]
    rows = [
        (n, text, languages[n % 2], sources[n % 3], -1, "own")
        for n, text in texts.items()
    ]
    docs = frame(spark, [*rows, rows[0]], SCHEMA)
    results = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        results.append(docs.orderBy("doc_id").collect())
    filtered_ids, deduped_ids, passage_deduped_ids, sampled_ids, packed_ids = (
        [row.doc_id for row in rows] for rows in results
    )

    assert filtered_ids == [1, 2, 3, 4, 5, 100, *range(100, 200)]
    assert deduped_ids == [1, 3, 4, 5, *range(100, 200)]
    assert passage_deduped_ids == [1, 3, 4, *range(100, 200)]
    changed = [(row.text, row.n_chars) for row in results[2] if row not in results[1]]
    assert changed == [(generate_text(4, 200), len(generate_text(4, 200)))]
    assert len(set(sampled_ids)) == len(sampled_ids) < len(passage_deduped_ids) and set(
        results[3]
    ) <= set(results[2])
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in results[2:4]
    )
    assert 0.8 <= words_after / words_before < 0.99
    assert set(packed_ids) == set(sampled_ids)


def test_pipeline_handles_empty_corpus(spark, data_dir, tmp_path):
    schema = pq.read_schema(data_dir / "sf0.001" / "documents.parquet")
    pq.write_table(schema.empty_table(), tmp_path / "documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
