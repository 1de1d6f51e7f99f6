"""Tests for the named queries and the corpus pipeline on sample and empty tables."""

import inspect

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import create_docs_df, edge_case_rows, random_text
from tests.support import assert_matches_sql, rows_of, table
from tillroll.llm import queries
from tillroll.llm.chat import ChatTemplate
from tillroll.sources.tables import read_table
from tillroll.sqlfiles import load_sql

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def no_rows(spark, test_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-rows")
    for name in ("documents", "embeddings", "labels", "benchmark", "conversations"):
        empty_df = read_table(spark, str(test_data / "sf0.001"), name).limit(0)
        empty_df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []


@pytest.mark.parametrize("name", ["nearest_embeddings", "repeated_passages"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir), load_sql("llm", name), sample_dir
    )


def test_chat_transcripts_round_trip(spark, sample_dir):
    turns = (
        read_table(spark, sample_dir, "conversations")
        .orderBy("conv_id", "turn")
        .collect()
    )
    parts = (
        queries.chat_transcripts(spark, sample_dir)
        .sort("conv_id", "section", "part")
        .collect()
    )
    parsed_turns = [
        (part.conv_id, *turn)
        for part in parts
        for turn in ChatTemplate().turns(part.text)
    ]
    assert parsed_turns == [
        (turn.conv_id, turn.role, turn.text or "") for turn in turns
    ]


def test_toxicity_predictions_match_held_out_labels(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = scores.join(read_table(spark, data_dir, "labels"), "doc_id")
    positive_rates = dict(labeled_df.groupBy("toxic").agg(F.avg("predicted")).collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.005


def selection_rate_by_quality(spark, data_dir, labels):
    labeled_df = queries.quality_sample(spark, data_dir).join(labels, "doc_id")
    return dict(
        labeled_df.groupBy("quality")
        .agg(F.avg(F.col("selected").cast("int")))
        .collect()
    )


def test_quality_sample_prefers_high_quality_documents(spark, sample_dir):
    rates = selection_rate_by_quality(
        spark, sample_dir, read_table(spark, sample_dir, "labels")
    )
    assert rates[1] > 0.9 and rates[0] < 0.2


def test_quality_sample_generalizes_to_held_out_labels(spark, test_data, tmp_path):
    labels = read_table(spark, str(test_data / "sf0.1"), "labels")
    labels.filter("doc_id % 3 != 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        test_data / "sf0.1" / "documents.parquet"
    )
    rates = selection_rate_by_quality(
        spark, str(tmp_path), labels.filter("doc_id % 3 = 0")
    )
    print(f"selected by quality: {rates}")
    assert rates[1] > 0.9 and rates[0] < 0.2


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # Synthetic documents: toxic text, duplicates, a repeated passage and a leaked benchmark question.
    passage = random_text(-1, 60)
    question = random_text(-2, 20)
    clean = [(n, random_text(n, 120)) for n in range(10, 130)]
    toxic = [(n, f"{random_text(n, 40)} idiot") for n in range(200, 240)]
    injected = [
        (300, clean[0][1].upper()),
        (301, f"{random_text(301, 300)} {passage}"),
        (302, f"{passage} {random_text(302, 300)}"),
        (303, f"{random_text(303, 90)} {question}"),
        (304, passage),
        (305, f"{random_text(305, 90)} 1d10t"),
        (306, random_text(306, 9) + "\n" * 2_000_000 + "end"),
    ]
    labels = [(n, 0) for n, _ in clean] + [(n, 1) for n, _ in toxic]
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = table(spark, [(1, question)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = create_docs_df(spark, clean + toxic + injected + edge_case_rows())
    docs = docs.withColumn("n_chars", F.length("text"))

    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        output_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert output_df.dtypes == docs.dtypes
        removed_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        removed_ids[name] = [doc_id for (doc_id,) in rows_of(removed_df)]
        docs = output_df
    assert removed_ids == {
        "toxicity": [*range(200, 240), 305],
        "near_duplicates": [300, 901, 902, 905],
        "repeated_passages": [304],
        "decontamination": [303],
    }
    trimmed = docs.filter("doc_id = 302").first()
    assert (trimmed.text, trimmed.n_chars, trimmed.n_words) == (
        random_text(302, 300),
        len(trimmed.text),
        "n_words",
    )
    plan = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert rows_of(plan.filter("piece = 0").select("doc_id")) == rows_of(
        docs.select("doc_id")
    )
