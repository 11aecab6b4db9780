"""Predefined corpus queries, each applying one operator to a full table in a corpus folder.

The folder holds `documents`, `labels`, `benchmark`, `embeddings` and `pages` as `<table>.parquet`.
Tokenizer files are read from the `tokenizers` directory, which defaults to the TOKENIZER_DIR
environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.class_lm import score_texts, train_class_model
from starloom.llm.decontamination import find_contamination
from starloom.llm.embedding_dedup import cluster_embeddings
from starloom.llm.jaccard_join import jaccard_groups
from starloom.llm.quality import score_quality
from starloom.llm.sentence_pieces import decode_pieces, encode_pieces
from starloom.llm.substring_dedup import remove_repeats
from starloom.llm.tasks import configure_arrow_workers
from starloom.llm.token_counts import count_tokens
from starloom.llm.url_filter import ALLOW, BLOCK, filter_urls, mine_url_rules, url_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048

# Manual allow/block overrides for sites and path prefixes.
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return configure_arrow_workers(spark).read.parquet(
        f"{folder.rstrip('/')}/{table}.parquet"
    )


def get_tokenizer_path(name: str, tokenizers: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizers`, which defaults to TOKENIZER_DIR."""
    return str(Path(tokenizers or os.environ["TOKENIZER_DIR"]) / name)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's cluster and link count within its label, at cosine similarity 0.93."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"), threshold=0.93)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality and toxicity, using `source` as host and `lang` as path."""
    docs, labels = (
        read_table(spark, folder, table) for table in ("documents", "labels")
    )
    return score_quality(docs, labels, host="source", path="lang")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the matching items."""
    docs, benchmark = (
        read_table(spark, folder, table) for table in ("documents", "benchmark")
    )
    return find_contamination(
        docs.select("doc_id", "text"), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report bytes removed per document when repeats of 100+ bytes keep only their first copy."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs, length=100).select(
        "doc_id",
        (F.length("kept_bytes") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's group and link count at Jaccard similarity 0.85 on 4-word shingles."""
    return jaccard_groups(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a 2,048-token context."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, get_tokenizer_path(WORD_TOKENIZER, tokenizers)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def piece_encodings(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document to piece ids with 10% BPE dropout, and check that it round-trips."""
    model_path = get_tokenizer_path(PIECE_MODEL, tokenizers)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decode_pieces(
        encode_pieces(docs, model_path, dropout=0.1), model_path
    ).select(
        "doc_id",
        "ids",
        F.coalesce(F.array_size("ids"), F.lit(0)).cast("long").alias("n_tokens"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a class-based model trained on an 80% split."""
    held_out = F.expr("crc32(CAST(doc_id AS string)) % 5 <=> 1").alias("held_out")
    docs = read_table(spark, folder, "documents").select("doc_id", held_out, "text")
    model = train_class_model(docs.filter("NOT held_out"))
    return score_texts(docs, model).select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by `SITE_RULES`, falling back to rules mined from labels.

    Pages are joined to labels on the document id at the end of the URL path. Junk and toxic pages
    are labelled as blocked.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    url_doc_id = F.regexp_extract(url_path(F.col("url")), r"/([0-9]+)(?:/|\.html)?$", 1)
    labelled_urls = (
        pages.withColumn("doc_id", url_doc_id.try_cast("long"))
        .join(
            read_table(spark, folder, "labels").select("doc_id", "quality", "toxic"),
            "doc_id",
        )
        .selectExpr("url", "quality = 0 OR toxic = 1 AS blocked")
    )
    return filter_urls(pages, mine_url_rules(labelled_urls), SITE_RULES).drop("url")
