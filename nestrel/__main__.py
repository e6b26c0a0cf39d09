"""Command line: ``python -m nestrel <command> ...`` (or through ``spark-submit``).

Commands
  import      raw dossiers (JSON Lines or Parquet) into the thirty tables
  validate    check imported tables against the dossiers they came from
  quarantine  check raw JSON lines; write the report and the corrupt lines
  wordcount   per-second word counts of captured feed files (Parquet), as a stream
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from nestrel import schemas as S
from nestrel.plans import jobs as J
from nestrel.plans import registry as R
from nestrel.plans.validate import validate_tables
from nestrel.sources import json_lines as JL
from nestrel.sources.tables import JdbcTables, ParquetTables
from nestrel.streaming import word_count as W
from nestrel.workspace import new_run_folder


def _dossiers(spark: SparkSession, path: str, fmt: str):
    """Raw dossiers; corrupt JSON lines are counted and kept in a quarantine, blank ones left out."""
    if fmt == "json":
        run = new_run_folder(spark, "raw-lines")
        checked = JL.check_lines(JL.read_line_files(spark, path), run)
        corrupt = spark.read.parquet(f"{run}/quarantine").count()
        if corrupt:
            print(f"{corrupt} corrupt lines left out; see {run}/quarantine")
        return JL.good_dossiers(checked, f"{run}/ok-lines")
    return spark.read.schema(S.DOSSIER_SCHEMA).parquet(path)


WRITE_OPTIONS = ("numPartitions", "batchsize")


def _jdbc_sink(spark: SparkSession, url: str, properties_file: str | None) -> JdbcTables:
    """A database sink; connection settings come from a properties file, not the command line."""
    settings: dict[str, str] = {}
    if properties_file:
        with open(properties_file, encoding="utf-8") as handle:
            for line in handle:
                line = line.strip()
                if line and not line.startswith("#") and "=" in line:
                    key, value = line.split("=", 1)
                    settings[key.strip()] = value.strip()
    options = {k: settings.pop(k) for k in WRITE_OPTIONS if k in settings}
    return JdbcTables(spark, url, settings, options)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m nestrel")
    sub = parser.add_subparsers(dest="command", required=True)

    imp = sub.add_parser("import", help="load raw dossiers into the thirty tables")
    imp.add_argument("input")
    imp.add_argument("output", help="folder that holds one Parquet folder per table (ignored with --jdbc-url)")
    imp.add_argument("run_dir", help="folder for staged keys and progress of this run")
    imp.add_argument("--format", choices=["json", "parquet"], default="json")
    imp.add_argument("--mode", choices=["append", "overwrite"], default="append")
    imp.add_argument("--tables", nargs="*", help="load only these tables")
    imp.add_argument("--resume", action="store_true", help="continue a stopped run")
    imp.add_argument("--strict", action="store_true", help="fail on null array elements")
    imp.add_argument("--jdbc-url", help="load into this database instead of Parquet folders")
    imp.add_argument(
        "--jdbc-properties", help="file of key=value lines (user, password, driver, numPartitions, batchsize)"
    )

    val = sub.add_parser("validate", help="check imported tables against their dossiers")
    val.add_argument("input")
    val.add_argument("output")
    val.add_argument("--format", choices=["json", "parquet"], default="json")

    qua = sub.add_parser("quarantine", help="check raw JSON Lines files")
    qua.add_argument("input")
    qua.add_argument("report")
    qua.add_argument("quarantine")

    wc = sub.add_parser("wordcount", help="per-second word counts of captured feed files")
    wc.add_argument("input")
    wc.add_argument("output")
    wc.add_argument("checkpoint")
    wc.add_argument("--files-per-batch", type=int, default=1)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"nestrel-{args.command}").getOrCreate()

    if args.command == "import":
        sink = ParquetTables(spark, args.output)
        if args.jdbc_url:
            sink = _jdbc_sink(spark, args.jdbc_url, args.jdbc_properties)
        counts = J.import_dossiers(
            _dossiers(spark, args.input, args.format),
            sink,
            args.run_dir,
            tables=args.tables,
            mode=args.mode,
            resume=args.resume,
            null_elements="error" if args.strict else "skip",
        )
        counts.show(len(R.TABLES), truncate=False)
    elif args.command == "validate":
        tables = [t.name for t in R.IMPORT_TABLES]
        report = validate_tables(_dossiers(spark, args.input, args.format), ParquetTables(spark, args.output), tables)
        report.show(len(tables), truncate=False)
    elif args.command == "quarantine":
        statuses = JL.line_statuses(JL.classify_lines(JL.read_line_files(spark, args.input)))
        statuses.write.parquet(args.report + "_statuses")
        checked = spark.read.parquet(args.report + "_statuses")
        JL.quarantine_report(checked).write.parquet(args.report)
        JL.quarantined_lines(checked).write.parquet(args.quarantine)
    elif args.command == "wordcount":
        stream = W.feed_stream(spark, args.input, max_files_per_trigger=args.files_per_batch)
        W.start_stream(stream, W.FeedBatchWriter(args.output), args.checkpoint).awaitTermination()


if __name__ == "__main__":
    main()
