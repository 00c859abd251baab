"""Corpus preprocessing pipeline: quality filtering, fuzzy and substring deduplication, decontamination, tokenization.

Each stage consumes the output of the previous one. ``sf_dir`` is the data directory containing ``documents``,
``labels`` and ``benchmark``. All stages except the last preserve the input columns, regardless of their names.
They drop rows with a null ``doc_id``, evaluate rows with the same ``doc_id`` together, process text of any length
without truncation, and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import bpe
from staylens.llm.decontamination import find_contamination
from staylens.llm.jaccard import JaccardJoin
from staylens.llm.queries import score_documents, load_tokenizer, read_table
from staylens.llm.substrings import remove_repeated_passages
from staylens.operators.skew import size_aware_lookup_join
from staylens.plans.folders import output_folder
from staylens.runtime import releasing_shuffles


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents, and those whose text is null or contains no words."""
    return _exclude_rejected(
        docs,
        score_documents(docs, read_table(spark, sf_dir, "labels")).filter("NOT keep"),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ``doc_id`` in each connected component.

    Documents match at a Jaccard threshold of 0.8 over five-word shingles. Documents with null or blank text are kept.
    """
    components_df = JaccardJoin(docs, shingle_words=5, threshold=0.8).components()
    return _exclude_rejected(docs, components_df.filter("doc_id != component_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50 or more words from all but the first document that contains them.

    Documents with every word removed are dropped, and ``n_chars`` is recomputed for modified text. Other documents,
    including those with null or blank text, are unchanged.
    """
    deduped_df = (
        remove_repeated_passages(docs, window=50).filter("n_removed > 0").alias("cut")
    )
    joined_df = (
        docs.filter("doc_id IS NOT NULL")
        .alias("docs")
        .join(deduped_df, "doc_id", "left")
    )
    new_cols = {"text": F.col("cut.text"), "n_chars": F.length("cut.text")}
    old_cols = {name: F.col(f"docs.`{name}`") for name in docs.columns}
    columns = [
        F.coalesce(new_cols[name], col).alias(name) if name in new_cols else col
        for name, col in old_cols.items()
    ]
    return joined_df.filter(
        "cut.n_removed IS NULL OR cut.n_removed < cut.n_words"
    ).select(*columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Documents with null or blank text are kept."""
    contamination_df = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )
    return _exclude_rejected(docs, contamination_df.filter("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, ``n_tokens`` and round-trip check. Null text is treated as empty."""
    encoded_df = bpe.round_trip(docs, load_tokenizer(spark))
    return encoded_df.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "decodes_exactly"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each result is written (to the shared folder by default) and read back."""
    output = output_folder(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for name, stage in STAGES:
            docs = output.publish(name, stage(spark, docs, sf_dir))
    return docs


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the rejected IDs. Text is shuffled only if there are too many IDs to broadcast."""
    filtered_df = size_aware_lookup_join(
        docs.filter("doc_id IS NOT NULL"),
        rejected_df.select("doc_id"),
        ["doc_id"],
        "text",
        "left_anti",
    )
    return filtered_df.select(*(f"`{name}`" for name in docs.columns))
