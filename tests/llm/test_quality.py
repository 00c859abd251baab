"""Tests for the quality classifier on held-out labels, and for its site priors on synthetic sites."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staylens.llm.quality import Priors, fit_classifier, score_quality
from staylens.runtime import create_local_df
from staylens.sources.folder import DataFolder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


class StubQualityClassifier:
    """Classifier stub that parses each document's text as its probability of being high quality."""

    def score(self, df):
        return df.selectExpr(
            "*", "1 AS n_words", "1 - double(text) AS junk", "0D AS toxic"
        ).drop("text")


def test_drops_junk_and_toxic_documents_and_keeps_clean_ones_on_held_out_data(
    spark, medium_dir
):
    tables = DataFolder(spark, medium_dir)
    docs_df = with_conflicting_columns(tables["documents"])
    labels_df = tables["labels"]
    invalid_labels_df = create_local_df(
        spark, [(None, 0, 1), (-1, 0, 0), (1, None, None)], LABEL_SCHEMA
    )
    classifier = fit_classifier(
        docs_df, labels_df.where("doc_id % 4 != 0").union(invalid_labels_df)
    )
    scored_df = score_quality(docs_df, classifier, "source").select(
        "doc_id", "keep", "toxicity"
    )
    held_out = scored_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id").toPandas()
    clean = held_out.query("quality == 1 and toxic == 0")
    assert clean.keep.mean() > 0.97
    assert held_out.query("quality == 0").keep.mean() < 0.1
    assert held_out.query("toxic == 1").keep.mean() < 0.3


def test_flags_unseen_toxic_word_variants_but_not_their_benign_prefix(spark):
    # The toxic words are synthetic: 'grumb' alone is benign, and each suffixed variant appears in only one document.
    texts = {
        doc_id: f"{generate_text(doc_id, 60)} {f'grumb{doc_id}' if doc_id % 3 == 0 else f'grumb {doc_id}'}"
        for doc_id in range(100, 700)
    }
    labels = [(doc_id, 1, int(doc_id % 3 == 0)) for doc_id in range(100, 600)]
    docs_df = documents(spark, texts)
    classifier = fit_classifier(docs_df, create_local_df(spark, labels, LABEL_SCHEMA))
    unseen_df = documents(
        spark,
        {1: f"{generate_text(1, 60)} Grumbish 7", 2: f"{generate_text(1, 60)} grumb 7"},
    )
    assert collect_sorted_tuples(
        score_quality(unseen_df, classifier, F.lit("")), "doc_id", "keep"
    ) == [(1, False), (2, True)]


def test_site_priors_adjust_borderline_scores_according_to_sample_size(spark):
    quality_by_url = {
        "https://Good.org/news/1": 0.95,
        "good.org/blog": 0.95,
        "spam.biz/ads?x=/y": 0.05,
    }
    quality_by_url |= {
        "spam.biz/pills": 0.05,
        "mixed.net/wiki": 0.9,
        "mixed.net:80/tags": 0.1,
    }
    rows = [
        (1, url, quality + 0.04 * (-1) ** i)
        for url, quality in quality_by_url.items()
        for i in range(200)
    ]
    rows += [
        (2, url, 0.5)
        for url in [*quality_by_url, "http://user@spam.biz/new", "tiny.io", "unseen.io"]
    ]
    rows += [(1, "tiny.io", 0.05), (3, "spam.biz/ads", 0.9999)]
    scored = score_quality(
        create_local_df(spark, rows, "doc_id long, url string, text double"),
        StubQualityClassifier(),
    ).toPandas()
    borderline_scores = scored.query("doc_id == 2").set_index(["host", "path"]).quality

    assert (
        borderline_scores["good.org", "news"] > 0.9
        and borderline_scores["spam.biz", "ads"] < 0.1
    )
    assert (
        borderline_scores["mixed.net", "wiki"] > 0.85
        and borderline_scores["mixed.net", "tags"] < 0.15
    )
    assert borderline_scores["spam.biz", "new"] < 0.1
    assert 0.2 < borderline_scores["tiny.io", ""] < 0.5
    assert borderline_scores["unseen.io", ""] == pytest.approx(0.5)
    assert scored.query("doc_id == 3").keep.all()


def test_estimate_recovers_host_and_path_prior_strengths(spark):
    rng = np.random.default_rng(0)
    hosts = np.repeat(np.arange(600), 8)
    host_good_rates = rng.beta(0.7 * 10, 0.3 * 10, 600)[hosts]
    path_sizes = rng.integers(1, 80, len(hosts))
    good_counts = rng.binomial(
        path_sizes, rng.beta(30 * host_good_rates, 30 * (1 - host_good_rates))
    )
    site_stats = pd.DataFrame(
        {
            "host": hosts,
            "path_size": path_sizes,
            "path_good": good_counts,
            "squares": good_counts,
        },
        dtype=float,
    )
    site_stats[["host_size", "host_good"]] = site_stats.groupby("host")[
        ["path_size", "path_good"]
    ].transform("sum")
    priors = Priors.estimate(spark.createDataFrame(site_stats))
    assert (priors.share, priors.host_strength, priors.path_strength) == pytest.approx(
        (0.7, 10, 30), rel=0.15
    )


def test_drops_only_blank_documents_when_all_training_examples_are_clean(spark):
    docs_df = documents(
        spark, dict(enumerate(EDGE_CASE_TEXTS)), (None, "no id"), (3, "one")
    )
    classifier = fit_classifier(
        docs_df,
        create_local_df(spark, [(3, 1, None), (4, 1, 0), (0, 1, 0)], LABEL_SCHEMA),
    )
    result_df = score_quality(docs_df, classifier, F.lit(None).cast("string"))
    assert collect_sorted_tuples(result_df, "doc_id", "keep") == [
        (None, True),
        *((doc_id, doc_id > 2) for doc_id in (0, 1, 2, 3, 3, 4, 5, 6, 7)),
    ]
