"""End-to-end tests for the named corpus queries and the corpus pipeline."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from latchwork.llm import queries
from latchwork.sources.scratch import materialize
from tests.llm.support import CONFLICTING_COLUMNS, random_text, collect_sorted, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.1")


def join_held_out_rows(predictions_df, folder: str, table_name: str) -> pd.DataFrame:
    predictions = predictions_df.toArrow().to_pandas()
    assert sorted(predictions.doc_id) == sorted(
        pd.read_parquet(f"{folder}/documents.parquet").doc_id
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert predictions.score.between(0, 1).all()
    return predictions[predictions.held_out].merge(
        pd.read_parquet(f"{folder}/{table_name}.parquet"), on="doc_id"
    )


def test_held_out_language_accuracy(spark, folder):
    held_out = join_held_out_rows(
        queries.document_languages(spark, folder), folder, "documents"
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.99


def test_held_out_quality_accuracy_per_class(spark, folder):
    held_out = join_held_out_rows(
        queries.document_quality(spark, folder), folder, "labels"
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.98


def test_held_out_toxicity_recall_and_false_positive_rate(spark, folder):
    held_out = join_held_out_rows(
        queries.document_toxicity(spark, folder), folder, "labels"
    )
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


def test_nearest_embeddings_recall(spark, folder):
    vectors = pd.read_parquet(f"{folder}/embeddings.parquet")
    ids = vectors.vec_id.to_numpy()
    matrix = np.stack(vectors.embedding).astype(float)
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    exact_top_k = zip(ids, ids[np.argsort(-scores)[:, :20]])
    expected = {
        (query_id, vec_id)
        for query_id, neighbour_ids in exact_top_k
        if query_id % 20 == 0
        for vec_id in neighbour_ids
    }
    actual = set(
        collect_sorted(queries.nearest_embeddings(spark, folder), "query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_every_stage_takes_effect_and_run_chains_them(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.01")
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == table(spark, DOCUMENTS_SCHEMA, []).dtypes
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(pd.read_parquet(tmp_path / name))
    quality_filtered, line_deduped, doc_deduped, decontaminated, mixed = stage_outputs

    assert (
        quality_filtered.merge(
            pd.read_parquet(f"{folder}/labels.parquet")
        ).quality.mean()
        > 0.99
    )
    lines = line_deduped.text.str.split("\n").explode().str.strip()
    assert lines[lines != ""].is_unique and list(line_deduped.n_chars) == list(
        line_deduped.text.str.len()
    )
    assert (
        set(quality_filtered.doc_id)
        > set(line_deduped.doc_id)
        >= set(doc_deduped.doc_id)
        > set(decontaminated.doc_id)
        >= set(mixed.doc_id)
    )
    items = pd.read_parquet(f"{folder}/benchmark.parquet").text
    assert not any(item in text for item in items for text in decontaminated.text)
    assert collect_sorted(corpus_pipeline.run(spark, folder)) == collect_sorted(docs_df)


@pytest.mark.parametrize(
    "number, kept",
    [
        (0, None),
        (1, [None, 1, 1, 3, 4]),
        (2, [None, 1, 3]),
        (3, [None, 1, 1, 2, 3, 4]),
        (4, None),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, data_dir, number, kept):
    folder, (_, stage) = str(data_dir / "sf0.001"), corpus_pipeline.STAGES[number]
    rows = [
        (None, "no id " * 50_000),
        (1, "twice"),
        (1, "twice"),
        (2, "twice", "en", "x", 5),
        (3, None),
        (4, ""),
    ]
    result_df = stage(
        spark, table(spark, DOCUMENTS_SCHEMA, rows, clashing=True), folder
    )
    ids = [doc_id for (doc_id,) in collect_sorted(result_df, "doc_id")]
    assert set(CONFLICTING_COLUMNS) <= set(result_df.columns)
    assert ids == kept if kept else not {3, 4} & set(ids)
    assert stage(spark, table(spark, DOCUMENTS_SCHEMA, []), folder).isEmpty()


def test_line_dedup_does_not_mask_remaining_contamination(spark, tmp_path):
    # The benchmark item and documents are synthetic.
    rng = random.Random(1)
    words = [f"q{n}" for n in range(52)]
    head = " ".join(words[:6])
    middle = " ".join(words[6:36])
    tail = " ".join(words[36:])
    leaked_passages = [f"{head}\n{middle}\n{tail}"] * 2 + [
        f"{head}\n{middle}\n",
        f"\n{middle}\n",
        head,
    ]
    rows = [
        (n, f"{random_text(rng, 90)} {passage} {random_text(rng, 90)}")
        for n, passage in enumerate(leaked_passages)
    ]
    docs_df = table(spark, DOCUMENTS_SCHEMA, rows)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "item_id long, text string", [(1, leaked_passages[0])]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    for _, stage in corpus_pipeline.STAGES[1:4]:
        assert docs_df.count() == len(rows)
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
    assert collect_sorted(docs_df, "doc_id") == [(3,), (4,)]
