"""Run one of the jobs. Cluster settings come from spark-submit or spark-defaults.conf."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coldfit import plans
from coldfit.datasets import (
    CHARTED_FEATURES,
    COMPOSITIONS,
    DATASETS,
    ELEMENT_COUNT,
    PROPERTIES,
    Dataset,
)
from coldfit.jobs import analyses, deliveries, screening, study
from coldfit.jobs.analyses import Settings
from coldfit.operators.charts import Chart
from coldfit.operators.regression import Penalty
from coldfit.operators.scaling import SCALING_METHODS
from coldfit.sources.csv_inference import infer_layout
from coldfit.sources.csv_ingest import CsvLayout
from coldfit.sources.csv_lines import read_lines
from coldfit.sources.outputs import Output
from coldfit.sources.scratch import scratch_scope
from coldfit.sources.tables import read_parquet

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_LAYOUTS = {dataset.name: dataset.layout for dataset in DATASETS}
_INPUT_HELP = (
    "CSV files (a file, folder or pattern), or a .parquet table of their lines"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the job, and show the start of its main table."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("coldfit").setLevel(logging.INFO)
    spark = SparkSession.builder.getOrCreate()
    with scratch_scope():
        args.run(spark, args).show(args.show, truncate=40)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV files into a typed table and a quarantine, and show the quarantine."""
    return deliveries.run_ingest(
        *_read_input(spark, args), Output(spark, args.output), args.strict_headers
    ).rejected()


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the unusable lines of both deliveries, with reasons."""
    lines = {
        dataset: read_lines(spark, path)
        for dataset, path in _get_source_paths(args).items()
    }
    return deliveries.run_validation(lines, Output(spark, args.output))


def _upsert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge CSV files into a copy of a stored table, and count the outcomes."""
    stored = read_parquet(spark, args.stored)
    output = Output(spark, args.output)
    merged = deliveries.run_upsert(
        stored, *_read_input(spark, args), output, args.strict_headers
    )
    return merged.groupBy("outcome").count()


def _regression(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune a linear model of the label by cross-validation, and rank its coefficients."""
    version = analyses.run_regression(
        *_read_input(spark, args), Output(spark, args.output), _build_settings(args)
    )
    return version.table("coefficients").orderBy("rank")


def _components(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit principal components, and write their reports, scores and charts."""
    version = analyses.run_components(
        *_read_input(spark, args), Output(spark, args.output), _build_settings(args)
    )
    return version.table("variance").orderBy("component")


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the tables behind correlation, box and scatter charts."""
    output = Output(spark, args.output)
    families = dict(args.family or analyses.EXPLORED_FAMILIES)
    roles = {"label": args.label, "group": args.group, "charted": args.scatter}
    version = analyses.run_exploration(
        *_read_input(spark, args), output, families, args.strict_headers, **roles
    )
    return version.table("box_stats")


def _study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run regression and components on both deliveries, resuming where an earlier run stopped."""
    return study.run_study(
        _get_source_paths(args),
        Output(spark, args.output),
        _build_settings(args),
        resume=not args.afresh,
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit a linear model on a stored table and save it."""
    penalty = Penalty(args.reg_param, args.elastic_net_param)
    model = screening.run_training(
        read_parquet(spark, args.input), Output(spark, args.output), penalty
    )
    return model.coefficient_table(spark).orderBy("std_rank")


def _retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge CSV files into a copy of a stored table, retrain, and serve whichever model does better."""
    stored = read_parquet(spark, args.stored)
    output = Output(spark, args.output)
    return screening.run_retraining(
        stored, *_read_input(spark, args), output, strict_headers=args.strict_headers
    )


def _screen(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score candidates with a saved model, and shortlist the most promising."""
    candidates = read_parquet(spark, args.input)
    trained = Output(spark, args.model)
    return screening.run_screening(
        candidates, trained, Output(spark, args.output), args.length
    ).orderBy("rank")


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query or stream on a data folder."""
    query = plans.catalog()[args.name]
    if "output" in inspect.signature(query).parameters:
        return query(spark, args.data, args.output)
    result = query(spark, args.data)
    return (
        Output(spark, args.output).publish_table(args.name, result)
        if args.output
        else result
    )


def _read_input(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, CsvLayout]:
    lines = read_lines(spark, args.input)
    return lines, (
        _LAYOUTS[args.layout]
        if args.layout
        else infer_layout(lines, args.key, args.text)
    )


def _get_source_paths(args: argparse.Namespace) -> dict[Dataset, str]:
    return {PROPERTIES: args.properties, COMPOSITIONS: args.compositions}


def _build_settings(args: argparse.Namespace) -> Settings:
    given = {
        field.name: getattr(args, field.name)
        for field in dataclasses.fields(Settings)
        if field.name in args
    }
    return Settings(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in given.items()
        }
    )


def _chart(text: str) -> Chart:
    axes, _, color_by = text.partition(":")
    return Chart(tuple(map(int, axes.split(","))), color_by or None)


def _family(text: str) -> tuple[str, list[str]]:
    name, columns = text.split("=", 1)
    return name, columns.split(",")


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    """Groups of options that several jobs take."""
    groups: dict[str, argparse.ArgumentParser] = defaultdict(
        lambda: argparse.ArgumentParser(add_help=False)
    )
    groups["output"].add_argument(
        "--output",
        required=True,
        help="folder in which each run publishes a new version",
    )
    groups["headers"].add_argument(
        "--strict-headers",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="fail on a mismatched header",
    )
    one, both, roles, tuning = (
        groups[name] for name in ("delivery", "deliveries", "roles", "tuning")
    )
    one.add_argument("--input", required=True, help=_INPUT_HELP)
    one.add_argument(
        "--layout",
        choices=_LAYOUTS,
        help="declared columns; inferred from the files if left out",
    )
    one.add_argument(
        "--key",
        help="without --layout: the integer column that identifies a sample, if any",
    )
    one.add_argument(
        "--text",
        nargs="*",
        help="without --layout: the text columns; all others must be numbers",
    )
    both.add_argument("--properties", required=True, help=_INPUT_HELP)
    both.add_argument("--compositions", required=True, help=_INPUT_HELP)
    roles.add_argument("--label", default=Settings.label, help="the column to explain")
    roles.add_argument(
        "--ignore",
        nargs="*",
        default=Settings.ignore,
        help="further columns that are no features",
    )
    tuning.add_argument("--folds", type=int, default=Settings.folds)
    tuning.add_argument(
        "--reg-params", type=float, nargs="+", default=Settings.reg_params
    )
    tuning.add_argument(
        "--elastic-net-params",
        type=float,
        nargs="+",
        default=Settings.elastic_net_params,
    )
    for option in ("--fit-intercept", "--standardization"):
        tuning.add_argument(option, action=argparse.BooleanOptionalAction, default=True)
    axes = groups["components"]
    axes.add_argument("--components", type=int, default=Settings.components)
    axes.add_argument("--scaling", choices=SCALING_METHODS, default=Settings.scaling)
    axes.add_argument(
        "--charts",
        type=_chart,
        nargs="+",
        metavar="AXES[:COLOUR]",
        help="for example 4,0,2:mass 3,1",
    )
    return dict(groups)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coldfit", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")
    shared = _build_parent_parsers()

    def command(run: Command, *groups: str) -> argparse.ArgumentParser:
        parents = [shared[name] for name in groups]
        own = commands.add_parser(
            run.__name__.lstrip("_"),
            parents=parents,
            help=run.__doc__,
            description=run.__doc__,
        )
        own.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        own.set_defaults(run=run)
        return own

    from_files = ("delivery", "headers", "output")
    command(_ingest, *from_files)
    command(_validate, "deliveries", "output")
    command(_upsert, *from_files).add_argument(
        "--stored", required=True, help="Parquet table to merge into"
    )
    command(_regression, *from_files, "roles", "tuning")
    command(_components, *from_files, "roles", "components")
    command(_retrain, *from_files).add_argument(
        "--stored", required=True, help="Parquet table of the earlier samples"
    )
    explore = command(_explore, *from_files)
    explore.add_argument(
        "--label", default=Settings.label, help="the column to explain"
    )
    explore.add_argument(
        "--group", default=ELEMENT_COUNT, help="the column whose values each get a box"
    )
    explore.add_argument(
        "--scatter",
        nargs="+",
        default=CHARTED_FEATURES,
        help="columns to chart against the label",
    )
    explore.add_argument(
        "--family",
        type=_family,
        nargs="+",
        metavar="NAME=A,B",
        help="columns to correlate",
    )
    resumable = command(
        _study, "deliveries", "headers", "output", "roles", "tuning", "components"
    )
    resumable.add_argument(
        "--afresh", action="store_true", help="run finished stages again"
    )

    train = command(_train, "output")
    train.add_argument(
        "--input", required=True, help="Parquet table of labelled samples"
    )
    train.add_argument(
        "--reg-param", type=float, default=screening.PROPERTY_PENALTY.reg_param
    )
    train.add_argument(
        "--elastic-net-param",
        type=float,
        default=screening.PROPERTY_PENALTY.elastic_net_param,
    )

    screen = command(_screen, "output")
    screen.add_argument("--input", required=True, help="Parquet table of candidates")
    screen.add_argument(
        "--model", required=True, help="output folder of a train or regression job"
    )
    screen.add_argument(
        "--length",
        type=int,
        default=screening.SHORTLIST_LENGTH,
        help="length of the shortlist",
    )

    query = command(_query)
    query.add_argument(
        "name",
        choices=sorted(plans.catalog()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--data", required=True, help="folder that holds the tables as <table>.parquet"
    )
    query.add_argument(
        "--output", help="folder for what the query writes, or else for its result"
    )
    return parser
