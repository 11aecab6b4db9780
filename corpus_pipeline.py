"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory, which
contains the `labels` and `benchmark` tables. All stages except the last preserve the input columns.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import decontaminate
from starloom.llm.jaccard_join import drop_near_duplicates
from starloom.llm.links import deduplicate_by_id
from starloom.llm.quality import score_quality
from starloom.llm.queries import PIECE_MODEL, read_table, get_tokenizer_path
from starloom.llm.sentence_pieces import encode_pieces
from starloom.llm.substring_dedup import remove_repeats
from starloom.session import build_session, materialize_result, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality and toxic documents, and documents that contain no words.

    The scorer uses `source` as the host and `lang` as the path. Before scoring, rows with a null ID
    are dropped and the rest are deduplicated by ID, keeping the row with the maximum `text` value.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    scores = score_quality(
        docs, read_table(spark, sf_dir, "labels"), host="source", path="lang"
    )
    valid_ids = scores.filter("kept").select("doc_id")
    return docs.join(valid_ids, docs["doc_id"] == valid_ids["doc_id"], "left_semi")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes, keeping the first occurrence.

    Documents that become blank are dropped, and `n_chars` is recomputed for modified text.
    Unmodified documents pass through as is, even if their text is null.
    """
    metadata = F.struct(
        *(f"`{name}`" for name in docs.columns if name != "text")
    ).alias("row")
    deduped = remove_repeats(docs.select("doc_id", "text", metadata), length=100)
    changed = F.col("n_removed") > 0
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns["text"] = F.when(changed, F.col("kept_text")).otherwise(F.col("text"))
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length("kept_text")).otherwise(
            columns["n_chars"]
        )
    filtered = deduped.filter(~changed | F.col("kept_text").rlike(r"\S"))
    return filtered.select(*(value.alias(name) for name, value in columns.items()))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with any benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece (BPE dropout 0.1), adding the `ids` and `n_tokens` columns."""
    encoded = encode_pieces(docs, get_tokenizer_path(PIECE_MODEL), dropout=0.1)
    return encoded.withColumn(
        "n_tokens", F.coalesce(F.array_size("ids"), F.lit(0)).cast("long")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_similar),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a corpus folder and write its result."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for Parquet")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
