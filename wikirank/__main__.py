"""Command line for the main jobs, for ``spark-submit``.

    spark-submit --py-files wikirank.zip -m wikirank rank --dumps s3a://bucket/dumps/ --out s3a://bucket/runs/r1
    spark-submit ... -m wikirank rank --records s3a://bucket/page_records/ --out s3a://bucket/runs/r1
    spark-submit ... -m wikirank resume --runs s3a://bucket/scratch/ --out s3a://bucket/resumed/
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from .plans import corpus as C
from .plans import stored_runs as SR
from .sources.records import read_page_records, read_tagged_records
from .sources.run_files import read_run_folders


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wikirank")
    sub = parser.add_subparsers(dest="command", required=True)
    rank = sub.add_parser("rank", help="rank a dump and publish outlinks, page_count and rankings")
    src = rank.add_mutually_exclusive_group(required=True)
    src.add_argument("--dumps", help="folder of dump files (plain, .gz or .bz2)")
    src.add_argument("--records", help="Parquet table of page blocks (record_id, xml, ...)")
    rank.add_argument("--out", required=True, help="output folder")
    rank.add_argument("--single-file", action="store_true", help="one file per published dataset")
    resume = sub.add_parser("resume", help="finish stopped runs from their scratch folders")
    resume.add_argument("--runs", required=True, help="folder holding one scratch folder per run")
    resume.add_argument("--out", required=True, help="output folder")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"wikirank-{args.command}").getOrCreate()
    if args.command == "rank":
        if args.dumps:
            # blocks read from files carry no id: equal blocks of one dump are one record
            records = read_tagged_records(spark, args.dumps).withColumn("record_id", F.xxhash64("dump_name", "xml"))
        else:
            records = read_page_records(spark, args.records)
        C.rank_corpus(records, args.out, single_file=args.single_file).show(20, truncate=False)
    else:
        SR.resume_stopped_runs(read_run_folders(spark, args.runs), args.out).show(20, truncate=False)


if __name__ == "__main__":
    main()
