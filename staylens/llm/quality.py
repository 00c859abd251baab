"""Document quality scoring with hierarchical empirical Bayes, combining a text classifier with site-level priors.

A classifier estimates the probability that each text is high quality. Each host's mean quality is shrunk toward the
corpus mean, and each path's mean toward its host's. The shrinkage strength is estimated from the corpus: the higher the
variance between hosts or paths, the more weight their own documents get. The path mean then replaces the corpus mean as
the prior for each document under that path.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.text_classifier import TextClassifier
from staylens.operators.skew import BYTES_PER_ENTRY, lookup_join, size_aware_lookup_join
from staylens.runtime import materialize

# Bounds on prior strength, as document pseudo-counts. A level with no between-group variance gets the upper bound.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e9
_MIN_PROBABILITY = 1e-6
# Captures the host and first path segment of a URL, with or without a scheme.
_HOST_PATH_PATTERN = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*/?([^/?#]*)"
)


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_fit_rows: int = 25_000
) -> TextClassifier:
    """Fit a classifier for ``junk`` and ``toxic`` from ``labels`` (``doc_id``, and 0/1 ``quality`` and ``toxic``).

    At most ``max_fit_rows`` labels are used, sampled by a hash of the id. Null labels are treated as unknown, labels
    without a matching document are ignored, and the worst label is used when an id has several.
    """
    targets = labels.filter(
        "doc_id IS NOT NULL AND coalesce(quality, toxic) IS NOT NULL"
    ).groupBy("doc_id")
    targets = targets.agg(
        F.expr("bool_or(quality = 0) AS junk"), F.expr("bool_or(toxic = 1) AS toxic")
    )
    sample = targets.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_fit_rows)
    texts = docs.select("doc_id", "text")
    examples = lookup_join(
        texts,
        sample,
        ["doc_id"],
        "text",
        "inner",
        lookup_bytes=max_fit_rows * BYTES_PER_ENTRY,
    )
    return TextClassifier.fit(
        materialize(examples.hint("rebalance", "doc_id")), ["junk", "toxic"]
    )


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    url: Column | str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text`` and a ``url``) for quality and toxicity.

    Returns ``doc_id``, ``host``, ``path``, the classifier's ``text_quality``, leave-one-out estimates of
    ``host_quality`` and ``path_quality``, the posterior ``quality``, ``toxicity``, and a ``keep`` flag that is true
    when quality is at least ``threshold`` and toxicity is below it.

    Texts that are null or contain no words get quality 0, and texts are never truncated. A null URL maps to an empty
    host. Every row is scored, including duplicates and rows with a null id. Other columns are ignored, and empty input
    produces an empty result.
    """
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, _HOST_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_PATH_PATTERN, 2)
    scored = classifier.score(
        docs.select("doc_id", host.alias("host"), path.alias("path"), "text")
    )
    scored = materialize(
        scored.withColumn("text_quality", F.expr("if(n_words > 0, 1 - junk, 0)"))
    )

    p_good = F.col("text_quality")
    path_stats = scored.groupBy("host", "path").agg(
        F.count("*").cast("double").alias("path_size"),
        F.sum(p_good).alias("path_good"),
        F.sum(p_good**2).alias("squares"),
    )
    path_stats = materialize(path_stats)
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_size").alias("host_size"), F.sum("path_good").alias("host_good")
    )
    site_stats = size_aware_lookup_join(path_stats, host_stats, ["host"], "path")
    priors = Priors.estimate(site_stats)

    def shrink_mean(level: str, prior_mean: Column | float, strength: float) -> Column:
        return (F.col(f"{level}_good") - p_good + strength * prior_mean) / (
            F.col(f"{level}_size") - 1 + strength
        )

    good_weight = p_good * F.col("path_quality") / priors.share
    junk_weight = (1 - p_good) * (1 - F.col("path_quality")) / (1 - priors.share)
    return (
        size_aware_lookup_join(scored, site_stats, ["host", "path"], "doc_id")
        .withColumn(
            "host_quality", shrink_mean("host", priors.share, priors.host_strength)
        )
        .withColumn(
            "path_quality",
            shrink_mean("path", F.col("host_quality"), priors.path_strength),
        )
        .withColumn(
            "quality",
            F.coalesce(F.try_divide(good_weight, good_weight + junk_weight), p_good),
        )
        .withColumnRenamed("toxic", "toxicity")
        .select(
            "doc_id",
            "host",
            "path",
            "text_quality",
            "host_quality",
            "path_quality",
            "quality",
            "toxicity",
        )
        .withColumn(
            "keep", (F.col("quality") >= threshold) & (F.col("toxicity") < threshold)
        )
    )


@dataclass(frozen=True)
class Priors:
    """Corpus-wide ``share`` of high-quality documents, and host and path prior strengths as document pseudo-counts."""

    share: float
    host_strength: float
    path_strength: float

    @classmethod
    def estimate(cls, site_stats: DataFrame) -> "Priors":
        """Estimate priors by the method of moments (unbalanced nested ANOVA). ``site_stats`` has one row per path."""
        totals = site_stats.selectExpr(
            "sum(path_size) AS documents",
            "count(*) AS paths",
            "count(DISTINCT host) AS hosts",
            "sum(path_good) AS good",
            "sum(squares) AS by_document",
            "sum(path_good * path_good / path_size) AS by_path",
            "sum(path_good * host_good / host_size) AS by_host",
            "sum(path_size * path_size / host_size) AS path_weight",
            "sum(path_size * path_size) / sum(path_size) AS typical_path",
            "sum(path_size * host_size) / sum(path_size) AS typical_host",
        ).first()
        if not totals.paths:
            return cls(0.5, STRONGEST_PRIOR, STRONGEST_PRIOR)

        def estimate_variance(sum_sq: float, weight: float) -> float:
            return max(sum_sq / weight, 0.0) if weight > 1e-6 else 0.0

        def estimate_strength(within_var: float, between_var: float) -> float:
            return (
                min(max(within_var / between_var, WEAKEST_PRIOR), STRONGEST_PRIOR)
                if between_var
                else STRONGEST_PRIOR
            )

        doc_var = estimate_variance(
            totals.by_document - totals.by_path, totals.documents - totals.paths
        )
        path_sum_sq = (
            totals.by_path - totals.by_host - (totals.paths - totals.hosts) * doc_var
        )
        path_var = estimate_variance(path_sum_sq, totals.documents - totals.path_weight)
        host_sum_sq = (
            totals.by_host
            - totals.good**2 / totals.documents
            - (totals.hosts - 1) * doc_var
        )
        host_sum_sq -= (totals.path_weight - totals.typical_path) * path_var
        host_var = estimate_variance(
            host_sum_sq, totals.documents - totals.typical_host
        )
        corpus_mean = min(
            max(totals.good / totals.documents, _MIN_PROBABILITY), 1 - _MIN_PROBABILITY
        )
        return cls(
            corpus_mean,
            estimate_strength(doc_var + path_var, host_var),
            estimate_strength(doc_var, path_var),
        )
