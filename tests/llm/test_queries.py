"""Tests for the corpus queries, run against the sample tables."""

import hashlib
import os
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece

from tests.llm import brute_force
from tests.support import sort_rows, rows
from tillhouse.llm import queries
from tillhouse.plain_sql import load_sql


@pytest.fixture(scope="module")
def data_dir(samples):
    return str(samples / "sf0.01")


def sample(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def run_sql(data_dir, query_name):
    with duckdb.connect() as conn:
        for view in ("documents", "embeddings", "pages"):
            conn.execute(f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'")
        result = conn.sql(load_sql(query_name))
        return list(result.columns), sort_rows(result.fetchall())


def roc_auc(labels, scores):
    return (scores.rank()[labels == 1].mean() - (labels.sum() + 1) / 2) / (
        labels == 0
    ).sum()


@pytest.mark.parametrize(
    "query", [queries.nearest_vectors, queries.url_verdicts, queries.repeated_passages]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    result_df = query(spark, data_dir)
    assert (result_df.columns, rows(result_df)) == run_sql(data_dir, query.__name__)


def test_source_mix_meets_targets(spark, data_dir):
    mix_pdf = queries.source_mix(spark, data_dir).toArrow().to_pandas()
    sources_pdf = mix_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    weights = np.arange(len(sources_pdf)) % 3 + 1
    assert sources_pdf["target"].to_numpy() == pytest.approx(
        mix_pdf["size"].sum() * weights / weights.sum()
    )
    assert (sources_pdf["taken"] - sources_pdf["target"]).abs().max() <= 0.5


def test_encodings_match_sentencepiece(spark, data_dir, tokenizer_dir):
    tokenizer = sentencepiece.SentencePieceProcessor(
        os.path.join(tokenizer_dir, queries.TOKENIZER_FILE)
    )
    expected = []
    for doc in sample(data_dir, "documents").itertuples():
        token_ids = tokenizer.encode(doc.text, add_bos=True, add_eos=True)
        payloads = (
            np.array(token_ids, "<u4").tobytes(),
            tokenizer.decode(token_ids).encode(),
        )
        expected.append(
            (
                doc.doc_id,
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert rows(queries.piece_encodings(spark, data_dir, tokenizer_dir)) == sorted(
        expected
    )


def test_text_duplicates_match_brute_force(spark, samples):
    docs_pdf = sample(samples / "sf0.001", "documents")
    expected = brute_force.expected_text_groups(
        dict(zip(docs_pdf["doc_id"], docs_pdf["text"])), 3, "0.85"
    )
    assert rows(queries.text_duplicates(spark, str(samples / "sf0.001"))) == expected


def test_embedding_duplicates_match_brute_force(spark, data_dir):
    vectors = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    ]
    assert rows(
        queries.embedding_duplicates(spark, data_dir)
    ) == brute_force.expected_vector_groups(vectors, 0.93)


def test_language_detection_is_accurate_on_held_out_documents(spark, data_dir):
    results = (
        queries.document_languages(spark, data_dir)
        .toArrow()
        .to_pandas()
        .merge(sample(data_dir, "documents"))
    )
    assert list(results["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in results["doc_id"]
    ]
    assert (results["lang_pred"] == results["lang"])[results["held_out"]].mean() > 0.99


def test_toxicity_model_is_accurate_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    scores_pdf = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .toArrow()
        .to_pandas()
    )
    scores_pdf = scores_pdf.merge(sample(data_dir, "labels"))
    assert roc_auc(scores_pdf["toxic"], scores_pdf["score"]) > 0.93
    assert scores_pdf["predicted"][scores_pdf["toxic"] == 1].mean() > 0.9
    assert scores_pdf["predicted"][scores_pdf["toxic"] == 0].mean() < 0.01


def test_high_quality_held_out_documents_score_lower(spark, data_dir):
    scores_pdf = (
        queries.quality_scores(spark, data_dir).filter("held_out").toArrow().to_pandas()
    )
    scores_pdf = scores_pdf.merge(sample(data_dir, "labels"))
    assert roc_auc(scores_pdf["quality"], -scores_pdf["score"]) > 0.7
