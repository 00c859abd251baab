"""Queries that run each corpus operator on a full table in a data directory, with digests for comparing runs."""

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import bpe, quality, warc
from staylens.llm.archive import Archive
from staylens.llm.chats import format_chats
from staylens.llm.decontamination import find_contamination
from staylens.llm.jaccard import JaccardJoin
from staylens.llm.languages import LanguageModel
from staylens.llm.licenses import scan_licenses
from staylens.llm.substrings import remove_repeated_passages
from staylens.llm.vector_search import nearest_neighbors
from staylens.plans.folders import output_folder
from staylens.runtime import releasing_shuffles
from staylens.sources import files
from staylens.sources.folder import utc_now

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory with its schema unchanged."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def load_tokenizer(spark: SparkSession, ranks_path: str | None = None) -> bpe.Tokenizer:
    """Load a tokenizer from a rank file, defaulting to the multilingual one in the local TOKENIZER_DIR directory."""
    path = ranks_path or posixpath.join(
        f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}", RANK_FILE
    )
    return bpe.Tokenizer(bpe.parse_ranks(files.read_bytes(spark, path)))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents that have no URL, using ``source`` as the host and ``lang`` as the path."""
    synthetic_url = F.concat_ws("/", F.coalesce("source", F.lit("")), "lang")
    return quality.score_quality(
        docs, quality.fit_classifier(docs, labels), url=synthetic_url
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store pages in a content-addressed archive, export them as WARC files, and return an index of the records."""
    output = output_folder(spark, output_dir, "warc")
    archive = Archive(spark, output.child("archive"))
    with releasing_shuffles(spark):
        archive.add_parts(
            *warc.build_page_records(
                read_table(spark, data_dir, "pages"), captured_at=utc_now()
            )
        )
        warc.write_warc(archive.records(), output.child("warc"))
    return warc.index_records(warc.read_warc(spark, output.child("warc"))).drop(
        "record_id", "uri"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_tokenizer(spark, ranks_path)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality, toxicity and keep flag, using a classifier trained on the labels table."""
    return score_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversations that are not a prefix of another, rendered as ChatML with their training spans."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component, using a Jaccard threshold of 0.85 on four-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    ).components()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, returning word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=13
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors by inner product (excluding self) of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbors(embeddings, embeddings.filter("vec_id % 20 = 0"), count=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% of documents flagged ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "spans"
    )
