"""Run a predefined corpus query on a data directory and write the result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from meterline.llm import queries
from meterline.plans.catalogue import discover_queries


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = discover_queries(queries)
    parser = ArgumentParser("meterline.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir", help="the folder with the corpus tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"meterline {args.query}").getOrCreate()
    queries_by_name[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
