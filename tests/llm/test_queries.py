"""Tests for the corpus queries and pipeline on the provided datasets, synthetic cases and empty tables."""

import hashlib
import inspect
import os
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

import corpus_pipeline
from staylens.llm import bpe, queries, queries_sql
from staylens.runtime import run_in_parallel
from staylens.sources.folder import DataFolder
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS
from tests.support import assert_same_table, collect_sorted_tuples

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings", "conversations")
SQL_BY_QUERY = {
    queries.warc_round_trip: queries_sql.PAGE_RECORDS,
    queries.jaccard_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.repeated_passages: queries_sql.REPEATED_WORDS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_HITS,
}


@pytest.fixture(scope="module")
def merge_loop():
    ranks = bpe.parse_ranks(
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes()
    )
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def corpus_dir(medium_dir, tmp_path_factory) -> str:
    """Extend the provided tables with synthetic edge-case texts, duplicates and a one-word benchmark item."""
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = list(enumerate(EDGE_CASE_TEXTS * 2, start=5000))
    extra_rows = {
        "documents": [{"doc_id": key, "text": text} for key, text in texts],
        "pages": [{"page_id": key, "html": text} for key, text in texts],
        "benchmark": [{"item_id": key, "text": text} for key, text in texts[:4]],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(f"{medium_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    with duckdb.connect() as conn:
        for path in Path(corpus_dir).iterdir():
            conn.read_parquet(str(path)).create_view(path.stem)
        assert_same_table(
            query(spark, corpus_dir).toArrow(),
            conn.sql(SQL_BY_QUERY[query]).to_arrow_table(),
        )


def test_token_digests_match_tiktoken(spark, small_dir, merge_loop):
    expected = []
    for doc in pd.read_parquet(f"{small_dir}/documents.parquet").itertuples():
        ids = np.array(merge_loop.encode_ordinary(doc.text), "<u4")
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(hashlib.sha256(raw).hexdigest() for raw in (ids, doc.text.encode())),
            )
        )
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, small_dir)) == sorted(
        expected
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predicted = queries.document_languages(spark, medium_dir).drop("spans").toPandas()
    assert predicted.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predicted.doc_id
    ]
    held_out = predicted[predicted.held_out].merge(
        pd.read_parquet(f"{medium_dir}/documents.parquet")
    )
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.97 and predicted.score.between(0, 1).all()


def test_embedding_search_has_high_recall(spark, medium_dir):
    matrix = np.stack(
        pd.read_parquet(f"{medium_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    ).astype(float)
    similarities = matrix @ matrix.T
    np.fill_diagonal(similarities, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(matrix), 20)
        for vec_id in np.argsort(-similarities[query_id])[:20]
    }
    actual = collect_sorted_tuples(
        queries.nearest_embeddings(spark, medium_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) > 0.95 * len(expected)


def test_empty_tables_produce_empty_results(spark, small_dir, tmp_path):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    functions = [
        member for member in vars(queries).values() if inspect.isfunction(member)
    ]
    functions.remove(queries.read_table)
    jobs = [
        corpus_pipeline.run,
        *(job for job in functions if "data_dir" in inspect.signature(job).parameters),
    ]
    assert (
        run_in_parallel(
            spark, [lambda job=job: job(spark, str(tmp_path)).collect() for job in jobs]
        )
        == [[]] * 11
    )


def test_pipeline_stages_remove_injected_defects_and_preserve_clean_documents(
    spark, medium_dir, tmp_path, merge_loop
):
    docs, labels, benchmark = (
        pd.read_parquet(f"{medium_dir}/{name}.parquet") for name in TABLES[:3]
    )
    clean_docs = docs.merge(labels).query(
        "quality == 1 and toxic == 0 and lang == 'en'"
    )
    vocabulary = " ".join(clean_docs.text).split()
    rng = np.random.default_rng(0)
    text_a, text_b, text_c, text_d, text_e = (
        " ".join(rng.choice(vocabulary, 300)) for _ in range(5)
    )
    # Synthetic documents: randomly sampled words with injected toxic terms, symbols, duplicates and a benchmark item.
    injected_texts = {
        5000: text_a,
        5001: text_b,
        5002: f"{text_c} stupid idiot moron loser trash",
        5003: "$$$ ".join(text_c.split()),
        5004: None,
        5005: text_a,
        5006: text_a.replace(" ", " the ", 2),
        5007: f"{text_d}\n{' '.join(text_b.split()[100:160])}",
        5008: f"{text_e} {' '.join(rng.choice(vocabulary, 12))}",
        None: text_c,
    }
    benchmark.loc[len(benchmark)] = [999, injected_texts[5008][-150:]]
    rows = [
        *docs.to_dict("records"),
        *({"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()),
    ]
    rows = [row | dict.fromkeys(CONFLICTING_COLUMN_NAMES, 1) for row in rows]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")
    benchmark.to_parquet(tmp_path / "benchmark.parquet", index=False)

    tokens_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "output"))
    output = DataFolder(spark, tmp_path / "output")
    stage_dfs = [
        spark.read.parquet(output.locate(name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == [*docs.columns, *CONFLICTING_COLUMN_NAMES] for df in stage_dfs
    )
    assert [
        [
            doc_id
            for (doc_id,) in collect_sorted_tuples(df.where("doc_id >= 5000"), "doc_id")
        ]
        for df in stage_dfs
    ] == [
        [5000, 5001, 5005, 5006, 5007, 5008],
        [5000, 5001, 5007, 5008],
        [5000, 5001, 5007, 5008],
        [5000, 5001, 5007],
    ]
    assert collect_sorted_tuples(stage_dfs[-1].where("doc_id = 5007"), "n_chars") == [
        (len(text_d) + 1,)
    ]
    expected_texts = {5000: text_a, 5001: text_b, 5007: f"{text_d}\n"}
    assert collect_sorted_tuples(
        tokens_df.where("doc_id >= 5000"), "doc_id", "ids"
    ) == [
        (doc_id, merge_loop.encode_ordinary(text))
        for doc_id, text in expected_texts.items()
    ]
    assert tokens_df.where("NOT decodes_exactly").isEmpty()
