"""Load files, write reports and keep tables current, on Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from typing import Any

from tallyworks.commerce import streams as commerce_streams
from tallyworks.commerce.report import COMMERCE_REPORT
from tallyworks.plans.report import HEADLINE, UnknownNameError, get_keyword_parameters
from tallyworks.players import streams as players_streams
from tallyworks.players.report import PLAYERS_REPORT
from tallyworks.pricing import streams as pricing_streams
from tallyworks.pricing.report import PRICING_REPORT
from tallyworks.profiling.analyses import column_profile, table_sizes
from tallyworks.restaurants.report import RESTAURANTS_REPORT
from tallyworks.session import build_session
from tallyworks.sources.csv_export import CsvExport
from tallyworks.sources.errors import SourceError
from tallyworks.sources.warehouse import Export, load_exports, query_warehouse
from tallyworks.streaming.jobs import IngestOptions
from tallyworks.streaming.store import read_stream_table
from tallyworks.supply import streams as supply_streams
from tallyworks.supply.report import SUPPLY_REPORT

REPORTS = {
    "restaurants": RESTAURANTS_REPORT,
    "pricing": PRICING_REPORT,
    "supply": SUPPLY_REPORT,
    "players": PLAYERS_REPORT,
    "commerce": COMMERCE_REPORT,
}

STREAMS = {
    "order_lines": supply_streams.start_order_lines,
    "daily_late_rate": supply_streams.start_daily_late_rate,
    "customer_totals": supply_streams.start_customer_totals,
    "monthly_revenue": commerce_streams.start_monthly_revenue,
    "cohort_retention": commerce_streams.start_cohort_retention,
    "outlier_alerts": pricing_streams.start_outlier_alerts,
    "file_quarantine": pricing_streams.start_file_quarantine,
    "valuation": players_streams.start_valuation,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. On an unknown name or invalid source, print a one-line error and return 1."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    try:
        options.command(options)
    except (SourceError, UnknownNameError) as error:
        print(f"tallyworks: {error}", file=sys.stderr)
        return 1
    return 0


def _run_list(options: argparse.Namespace) -> None:
    lines = []
    for subject, report in REPORTS.items():
        table_names = ", ".join(export.table.name for export in report.exports)
        lines.append(f"report {subject} (sources: {table_names})")
        for name, step in report.analyses.items():
            parameters = report.parameters(name)
            lines.append(
                f"  {name} {json.dumps(parameters)}" if parameters else f"  {name}"
            )
            lines.append(f"      {_get_docstring_summary(step.function)}")
    for name, start_stream in STREAMS.items():
        lines.append(
            f"stream {name} (sources: {', '.join(get_keyword_parameters(start_stream))})"
        )
        lines.append(f"      {_get_docstring_summary(start_stream)}")
    sys.stdout.write("\n".join(lines) + "\n")


def _resolve_exports(options: argparse.Namespace) -> list[Export]:
    """Return the selected report's exports with the CLI read options applied."""

    def apply_overrides(export: Export) -> Export:
        export = replace(export, headers={**export.headers, **dict(options.header)})
        if not isinstance(export, CsvExport):
            return export
        keep_extra = export.keep_extra or options.keep_extra
        return replace(export, keep_extra=keep_extra, infer=options.infer_types)

    return list(map(apply_overrides, REPORTS[options.subject].exports))


def _run_load(options: argparse.Namespace) -> None:
    sources = dict(options.source)
    tables = load_exports(
        build_session(), _resolve_exports(options), sources, options.warehouse
    )
    table_sizes(tables).show(len(tables), truncate=False)


def _run_report(options: argparse.Namespace) -> None:
    results = replace(REPORTS[options.subject], exports=_resolve_exports(options)).run(
        build_session(),
        options.warehouse,
        options.output,
        sources=dict(options.source),
        analysis=options.analysis,
        parameters=options.parameters,
    )
    results[options.analysis or HEADLINE].show(options.show, truncate=40)


def _run_sql(options: argparse.Namespace) -> None:
    result_df = query_warehouse(
        build_session(), options.warehouse, options.query, options.parameters
    )
    result_df.show(options.show, truncate=40)


def _run_stream(options: argparse.Namespace) -> None:
    start_stream = STREAMS[options.job]
    sources = dict(options.source)
    if sources.keys() != get_keyword_parameters(start_stream).keys():
        required_sources = ", ".join(get_keyword_parameters(start_stream))
        raise SourceError(
            f"The stream {options.job} takes exactly these sources: {required_sources}."
        )
    spark = build_session()
    ingest_options = IngestOptions(
        **{field.name: getattr(options, field.name) for field in fields(IngestOptions)}
    )
    start_stream(spark, options.location, ingest_options, **sources).awaitTermination()
    if options.show:
        read_stream_table(spark, options.location).show(options.show, truncate=40)


def _run_profile(options: argparse.Namespace) -> None:
    df = build_session().read.parquet(options.table)
    profile_df = column_profile(df, only_with_nulls=options.only_with_nulls)
    profile_df.show(len(df.columns), truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        return subparser

    def add_source_option(subparser: argparse.ArgumentParser, required: bool) -> None:
        subparser.add_argument(
            "--source",
            type=_parse_key_value,
            action="append",
            default=[],
            required=required,
            metavar="NAME=PATH",
            help="a table and the file, folder or glob that holds it; may be repeated",
        )

    def add_read_options(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--header",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="COLUMN=HEADER",
            help="a column that the files hold under another header; may be repeated",
        )
        subparser.add_argument(
            "--keep-extra",
            action="store_true",
            help="keep unknown columns, typed by their values",
        )
        subparser.add_argument(
            "--infer-types",
            action="store_true",
            help="keep every column and type it by its values",
        )

    add_command(
        "list", _run_list, "show every analysis and stream, with its parameters"
    )

    load = add_command(
        "load", _run_load, "refresh warehouse tables from CSV files or workbooks"
    )
    load.add_argument("subject", choices=REPORTS)
    load.add_argument("--warehouse", required=True, help="the folder of Parquet tables")
    add_source_option(load, required=True)
    add_read_options(load)

    report = add_command(
        "report", _run_report, "write all of a subject's analyses, or one"
    )
    report.add_argument("subject", choices=REPORTS)
    report.add_argument(
        "--warehouse", required=True, help="the folder of Parquet tables"
    )
    report.add_argument("--output", required=True, help="gets one folder per analysis")
    add_source_option(report, required=False)
    add_read_options(report)
    report.add_argument("--analysis", help="run only this analysis")
    report.add_argument(
        "--parameters", type=_parse_json_object, help="""such as '{"limit": 5}'"""
    )
    report.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    sql = add_command(
        "sql",
        _run_sql,
        "answer a query over the warehouse's tables, without changing them",
    )
    sql.add_argument(
        "query", help="Spark SQL that names the tables, and parameters as :name"
    )
    sql.add_argument("--warehouse", required=True, help="the folder of Parquet tables")
    sql.add_argument(
        "--parameters", type=_parse_json_object, help="""such as '{"state": "SP"}'"""
    )
    sql.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    stream = add_command("stream", _run_stream, "keep a table current as files arrive")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--location", required=True, help="holds the table and its checkpoint"
    )
    add_source_option(stream, required=True)
    stream.add_argument(
        "--csv", action="store_true", help="CSV exports arrive, not Parquet files"
    )
    stream.add_argument(
        "--files-per-batch", type=int, default=IngestOptions.files_per_batch
    )
    stream.add_argument(
        "--interval", help="keep running and look this often, such as '1 minute'"
    )
    stream.add_argument(
        "--state-partitions", type=int, help="tasks that share the state, for good"
    )
    stream.add_argument(
        "--show", type=int, default=0, metavar="ROWS", help="rows to print"
    )

    profile = add_command(
        "profile", _run_profile, "show the types and null counts of any Parquet table"
    )
    profile.add_argument("table", help="a Parquet file or folder")
    profile.add_argument("--only-with-nulls", action="store_true")
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    if not key or not value:
        raise argparse.ArgumentTypeError(
            f"expected a name, '=' and a value, got {text!r}"
        )
    return key, value


def _parse_json_object(text: str) -> dict[str, Any]:
    try:
        return {**json.loads(text)}
    except (TypeError, ValueError):
        raise argparse.ArgumentTypeError(
            f"expected a JSON object, got {text!r}"
        ) from None


def _get_docstring_summary(func: Callable[..., Any]) -> str:
    """Return the first line of a function's docstring with reST markup stripped."""
    unwrapped_func = getattr(func, "func", func)
    return (
        inspect.getdoc(unwrapped_func)
        .splitlines()[0]
        .replace(":func:", "")
        .replace("`", "")
    )
