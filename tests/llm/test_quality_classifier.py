import pickle

import numpy as np
from pyspark.sql import functions as F

from burdenhouse.llm.corpus import read_corpus
from burdenhouse.llm.quality_classifier import (
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from burdenhouse.llm.queries import build_quality_model, quality_scores
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
)


def to_noisy_uppercase(text):
    return text.upper().replace(" ", "!! ")


def train_model(spark, **limits):
    texts = [
        generate_text(n, 30) if n % 2 else to_noisy_uppercase(generate_text(n, 30))
        for n in range(40)
    ]
    labels = spark.range(60).selectExpr("id AS doc_id", "id % 2 AS label")
    return train_quality_model(
        documents(spark, texts, clashing=True), labels, steps=400, **limits
    )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = read_corpus(spark, sample_dir, "labels")
    held_out = (
        quality_scores(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert all(row.predicted for row in held_out if row.quality)
    assert np.mean([row.predicted for row in held_out if not row.quality]) < 0.15


def test_model_is_independent_of_held_out_labels_and_row_order(spark, small_dir):
    docs, labels = (
        read_corpus(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_label = F.expr(
        "if(crc32(binary(string(doc_id))) % 5 = 0, 1 - quality, quality)"
    )
    perturbed_model = build_quality_model(
        docs.repartition(3), labels.withColumn("quality", flipped_label)
    )
    assert np.array_equal(
        build_quality_model(docs, labels).embeddings, perturbed_model.embeddings
    )


def test_filter_scores_full_text_and_preserves_columns(spark):
    texts = [
        generate_text("a", 5_000),
        f"{generate_text('a', 5_000)} {to_noisy_uppercase(generate_text('b', 40_000))}",
    ]
    filtered_rows = filter_by_quality(
        documents(spark, texts, clashing=True), train_model(spark), 0.5
    ).collect()
    assert [(row.doc_id, row[5:]) for row in filtered_rows] == [
        (0, CONFLICTING_COLUMNS)
    ]


def test_row_and_byte_limits_each_cap_training_sample(spark):
    row_limited = train_model(spark, most_examples=1)
    byte_limited = train_model(spark, most_bytes=1)
    assert np.array_equal(row_limited.embeddings, byte_limited.embeddings)
    assert 0 < row_limited.embeddings.any(axis=1).sum() < 1_000


def test_training_collects_only_model_weights_to_driver(spark, monkeypatch):
    df = documents(spark, [generate_text(n, 1_000) for n in range(100)])
    labels = spark.range(100).selectExpr("id AS doc_id", "id % 2 AS label")
    collected = []

    def make_spy(action):
        def action_spy(input_df):
            collected.append(action(input_df))
            return collected[-1]

        return action_spy

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(type(df), name, make_spy(getattr(type(df), name)))
    model = train_quality_model(df, labels, width=1, steps=100)
    assert model.embeddings.any()
    assert (
        model.embeddings.nbytes
        < len(pickle.dumps(collected))
        < model.embeddings.nbytes + 1_000
    )


def test_scores_every_edge_case_row(spark, odd_corpus):
    scores = [row.score for row in quality_scores(spark, odd_corpus).collect()]
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1]


def test_scores_are_neutral_without_valid_training_examples(spark):
    df = documents(spark, ["text", None])
    model = train_quality_model(
        df, spark.range(2).selectExpr("id AS doc_id", "7 AS label")
    )
    assert score_quality(df, model).collect() == [(0, 0.5), (1, 0.5)]
