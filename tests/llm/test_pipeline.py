"""End-to-end tests for the corpus pipeline stages."""

from __future__ import annotations

from collections import Counter

import numpy as np

import corpus_pipeline
from termkin.llm.subwords import ID_DTYPE
from termkin.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id long, toxic int"


def test_each_stage_takes_effect_and_preserves_clean_documents(
    spark, tmp_path, library
):
    passage = generate_text(1000, 60)
    clean = {n: generate_text(n, 100) for n in range(200)} | {
        200: None,
        201: "",
        202: generate_text(202, 20_000),
    }
    # The insult is made up for the test.
    toxic = {n: f"{generate_text(n, 50)} gronkhead" for n in range(300, 330)}
    duplicates = {
        400: clean[1],
        401: replace_random_words(clean[2], 1, 0),
        None: clean[3],
    }
    with_passage = {n: f"{generate_text(n, 80)}{n}{passage}" for n in (500, 501)}
    texts = [*(clean | toxic | duplicates | with_passage).items(), (5, clean[5])]
    rows = [
        (n, t, None, "web" if n and n % 2 else None, len(t or "")) for n, t in texts
    ]
    labels = [(n, int(n in toxic)) for n in [*clean, *toxic][::2]]
    create_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")

    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs_df.dtypes
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    non_toxic, deduplicated, spans_removed, mixed, encoded = (
        df.collect() for df in results[1:]
    )

    assert {row.doc_id for row in non_toxic} == {*clean, *duplicates, *with_passage}
    assert sorted(row.doc_id for row in deduplicated) == [*clean, *with_passage]
    expected_texts = (
        clean | with_passage | {501: with_passage[501].removesuffix(passage)}
    )
    assert {row.doc_id: row.text for row in spans_removed} == expected_texts
    assert all(row.n_chars == len(row.text) for row in spans_removed if row.text)
    source_counts = Counter(row.source for row in mixed)
    assert source_counts["web"] > 250 > 50 > source_counts[None]
    assert sorted(
        (r.doc_id, library.decode(np.frombuffer(r.ids, ID_DTYPE))) for r in encoded
    ) == (sorted((row.doc_id, row.text or "") for row in mixed))


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("labels", LABELS_SCHEMA)):
        create_df(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
