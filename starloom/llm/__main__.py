"""Run a corpus query on a folder of tables and write its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starloom.llm import queries
from starloom.session import build_session, scratch_scope

QUERIES = (
    queries.similar_embeddings,
    queries.document_quality,
    queries.benchmark_contamination,
    queries.repeated_passages,
    queries.similar_documents,
    queries.token_counts,
    queries.piece_encodings,
    queries.language_model_scores,
    queries.url_verdicts,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starloom.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        command.add_argument("corpus", help="folder of the tables")
        command.add_argument("output", help="new folder for Parquet")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = spark or build_session()
    with scratch_scope(spark):
        args.query(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
