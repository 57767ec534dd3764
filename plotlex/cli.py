"""Command-line interface. The Spark config determines where jobs run; failures exit non-zero."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from plotlex.errors import PlotlexError
from plotlex.plans import file_jobs
from plotlex.plans.batch import run_batch
from plotlex.plans.loading import PARSERS, load_file
from plotlex.plans.saved_counts import StagedIndexBuild, rank_saved_counts
from plotlex.plans.stores import update_index
from plotlex.queries import all_queries
from plotlex.reports import quality
from plotlex.sources import paths
from plotlex.sources.dump import Dump
from plotlex.sources.lines import read_lines, read_stop_words, write_lines
from plotlex.sources.tables import SCHEMAS, Tables, write_table
from plotlex.sources.versioned import list_superseded_dirs
from plotlex.streaming import words
from plotlex.streaming.alerts import SearchAlerts
from plotlex.streaming.feeds import read_line_stream, read_table_stream
from plotlex.streaming.titles import TitleCastLines, union_input_lines
from plotlex.streaming.view import StreamingView

_DUMP_VIEWS = ["word-freq-stop", "title-cast-join"]
_TABLE_VIEWS = [
    "daily-word-count",
    "inverted-index",
    "edited-word-freq",
    "search-alerts",
    "trending-words",
]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("plotlex").setLevel(logging.INFO)
    try:
        args.command(args)
    except PlotlexError as error:
        print(f"plotlex: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plotlex", description="Film plot analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, handler, **defaults
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler, **defaults)
        return subparser

    def add_dump_command(
        name: str, summary: str, handler, **defaults
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, summary, handler, **defaults)
        subparser.add_argument(
            "base", help="folder whose data/ subfolder holds the input files"
        )
        subparser.add_argument(
            "output", help="folder in the base to write; an earlier one is replaced"
        )
        return subparser

    def add_text_job(
        name: str, summary: str, handler=_run_file_job, **defaults
    ) -> argparse.ArgumentParser:
        subparser = add_dump_command(
            name, summary, handler, stop_list=False, block_width=None, **defaults
        )
        subparser.add_argument(
            "--strict", action="store_true", help="fail on any malformed line"
        )
        subparser.add_argument(
            "--single-file", action="store_true", help="write one data file"
        )
        return subparser

    add_text_job("word-count", "count all words", job=file_jobs.WORD_COUNT)
    add_text_job("word-freq", "rank words by frequency", job=file_jobs.WORD_FREQ)
    add_text_job(
        "word-freq-stop", "rank words without stop words", job=file_jobs.WORD_FREQ_STOP
    )
    index_parser = add_text_job(
        "inverted-index", "build the inverted index", job=file_jobs.INVERTED_INDEX
    )
    index_parser.add_argument(
        "--stop-list", action="store_true", help="leave out stop words"
    )
    index_parser.add_argument(
        "--block-width", type=_positive_int, help="cut lists into ranges of so many ids"
    )
    add_text_job(
        "title-cast-join", "list titles and cast by id", job=file_jobs.TITLE_CAST_JOIN
    )
    add_text_job("run-all", "run the five jobs above, skipping finished ones", _run_all)
    add_text_job(
        "staged-index",
        "build the index, resuming from saved counts",
        _build_staged_index,
    )

    add_dump_command("validate", "count and store the suspect input lines", _validate)
    load_parser = add_dump_command(
        "load", "parse an input file into a Parquet table", _load
    )
    load_parser.add_argument("input", choices=PARSERS)
    load_parser.add_argument(
        "--strict", action="store_true", help="fail on any malformed line"
    )

    rank_parser = add_command(
        "rank-counts", "add up and rank saved word counts", _rank_counts
    )
    rank_parser.add_argument(
        "output", help="folder to write; an earlier one is replaced"
    )
    rank_parser.add_argument(
        "counts", nargs="+", help="folders of 'word TAB count' lines"
    )

    edits_parser = add_command(
        "apply-edits", "update stored plots and their index", _apply_edits
    )
    edits_parser.add_argument(
        "tables", help="folder with the tables plots and plot_edits"
    )
    edits_parser.add_argument(
        "store", help="folder for the stored plots and index; filled on first use"
    )
    edits_parser.add_argument(
        "--export", help="write the updated index, in blocks, as this Parquet table"
    )

    stream_parser = add_command(
        "stream", "keep a result current while files arrive", _run_stream
    )
    stream_parser.add_argument("view", choices=_DUMP_VIEWS + _TABLE_VIEWS)
    stream_parser.add_argument(
        "source", help=f"a base folder for {_DUMP_VIEWS}, else a folder of tables"
    )
    stream_parser.add_argument(
        "store", help="folder for the view's tables and checkpoint"
    )
    mode_group = stream_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", help="keep running and check this often, e.g. '1 minute'"
    )
    mode_group.add_argument(
        "--export", help="after catching up, write the result as this Parquet table"
    )

    superseded_parser = add_command(
        "superseded",
        "list the folders of a store that may be expired",
        _list_superseded,
    )
    superseded_parser.add_argument(
        "store", help="folder that 'stream' or 'apply-edits' keeps its tables in"
    )

    query_parser = add_command(
        "query", "run a named query over a folder of Parquet tables", _run_query
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see 'plotlex queries'"
    )
    query_parser.add_argument(
        "tables", help="folder that holds each table as <name>.parquet"
    )
    query_parser.add_argument(
        "output", nargs="?", help="Parquet table to write; else some rows are shown"
    )
    add_command("queries", "list the named queries", _list_queries)
    return parser


def _positive_int(text: str) -> int:
    if not text.isdigit() or int(text) == 0:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive integer")
    return int(text)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("plotlex").getOrCreate()


def _print_report(report_df: DataFrame) -> None:
    """Collect a small report to the driver and print it as JSON lines."""
    for row in report_df.collect():
        print(json.dumps(row.asDict()))


def _run_file_job(args: argparse.Namespace) -> None:
    job = (
        file_jobs.blocked_index_job(args.block_width) if args.block_width else args.job
    )
    if args.stop_list:
        job = job.with_stop_list()
    report = job.run(
        _get_spark_session(),
        args.base,
        args.output,
        strict=args.strict,
        single_file=args.single_file,
    )
    print(json.dumps(asdict(report)))


def _run_all(args: argparse.Namespace) -> None:
    options = {"strict": args.strict, "single_file": args.single_file}
    _print_report(run_batch(_get_spark_session(), args.base, args.output, **options))


def _build_staged_index(args: argparse.Namespace) -> None:
    build = StagedIndexBuild(_get_spark_session(), args.base, args.output)
    print(json.dumps({"lines_written": build.finish(args.strict, args.single_file)}))


def _validate(args: argparse.Namespace) -> None:
    spark = _get_spark_session()
    dump = Dump(args.base)
    output_path = file_jobs.output_folder(spark, dump, args.output)
    validation_df = quality.validate_lines(
        *[read_lines(spark, dump.path(name)) for name in PARSERS]
    )
    _print_report(
        quality.quarantine_invalid_lines(validation_df, output_path).orderBy(
            "input_name", "verdict"
        )
    )


def _load(args: argparse.Namespace) -> None:
    loaded_df = load_file(
        _get_spark_session(), args.base, args.input, args.output, args.strict
    )
    print(json.dumps({"rows_written": loaded_df.count()}))


def _rank_counts(args: argparse.Namespace) -> None:
    spark = _get_spark_session()
    paths.check_no_overlap(spark, args.output, args.counts)
    run_paths = {f"run_{i}": path for i, path in enumerate(args.counts)}
    ranking_df = rank_saved_counts(spark, run_paths).select("word", "freq")
    print(json.dumps({"lines_written": write_lines(ranking_df, args.output)}))


def _validate_store_paths(
    spark: SparkSession, source: str, store: str, export_path: str | None
) -> None:
    """Check that the store, the export path and the inputs in ``source`` do not overlap."""
    input_paths = [Dump(source).data_folder, *map(Tables(spark, source).path, SCHEMAS)]
    paths.check_no_overlap(spark, store, input_paths)
    if export_path:
        paths.check_no_overlap(spark, export_path, [*input_paths, store])


def _apply_edits(args: argparse.Namespace) -> None:
    spark = _get_spark_session()
    _validate_store_paths(spark, args.tables, args.store, args.export)
    tables = Tables(spark, args.tables)
    index = update_index(args.store, tables["plots"], tables["plot_edits"])
    if args.export:
        write_table(index.blocks(), args.export)


def _run_stream(args: argparse.Namespace) -> None:
    spark = _get_spark_session()
    build_view = _build_dump_view if args.view in _DUMP_VIEWS else _build_table_view
    _validate_store_paths(spark, args.source, args.store, args.export)
    view, stream_df = build_view(spark, args.view, args.source, args.store)
    view.start(stream_df, args.every).awaitTermination()
    if args.export:
        write_table(view.read(), args.export)


def _build_dump_view(
    spark: SparkSession, name: str, base: str, store: str
) -> tuple[StreamingView, DataFrame]:
    dump = Dump(base)
    if name == "title-cast-join":
        streams = [
            read_line_stream(spark, dump.path(input_name))
            for input_name in ("movie_lines", "character_lines")
        ]
        return TitleCastLines(spark, store), union_input_lines(*streams)
    view = words.WordFrequencies(
        spark, store, read_stop_words(spark, dump.path("stop_words"))
    )
    return view, read_line_stream(spark, dump.path("plot_lines"))


def _build_table_view(
    spark: SparkSession, name: str, tables_dir: str, store: str
) -> tuple[StreamingView, DataFrame]:
    tables = Tables(spark, tables_dir)
    source_table = "plots"
    match name:
        case "daily-word-count":
            view = words.DailyWordCounts(spark, store)
        case "inverted-index":
            view = words.InvertedIndex(spark, store)
        case "search-alerts":
            view = SearchAlerts(spark, store, tables["saved_searches"])
        case "trending-words":
            view = words.TrendingWords(spark, store, tables["stop_words"])
        case "edited-word-freq":
            view = words.EditedWordFrequencies(spark, store).initialize(tables["plots"])
            source_table = "plot_edits"
    return view, read_table_stream(spark, tables.path(source_table), source_table)


def _list_superseded(args: argparse.Namespace) -> None:
    for directory in list_superseded_dirs(_get_spark_session(), args.store):
        print(directory)


def _run_query(args: argparse.Namespace) -> None:
    spark = _get_spark_session()
    if args.output:
        paths.check_no_overlap(
            spark, args.output, map(Tables(spark, args.tables).path, SCHEMAS)
        )
    result_df = all_queries()[args.name].run(spark, args.tables)
    if args.output:
        write_table(result_df, args.output)
    else:
        result_df.show(truncate=60)


def _list_queries(args: argparse.Namespace) -> None:
    for name, query in sorted(all_queries().items()):
        print(f"{name:30} {query.purpose}")
