"""Command-line interface for the end-to-end jobs: ``python -m marketloom <job> --help``."""

from __future__ import annotations

import argparse
import dataclasses
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from marketloom.operators.screening import MARKET_KEY, ScreenConfig
from marketloom.periods import RebalanceSchedule, DateRange
from marketloom.plans import allocation, ingest, timing
from marketloom.plans.allocation import AllocationConfig
from marketloom.plans.feature_table import build_feature_table
from marketloom.plans.timing_per_asset import run_study_per_asset
from marketloom.queries.features import read_timing_inputs
from marketloom.queries.screens import read_stock_inputs
from marketloom.session import build_session
from marketloom.sources.tables import read_table
from marketloom.sources.workbooks import PanelLayout, RateLayout

STUDIES = {
    "standard": timing.STANDARD_STUDY,
    "log-full": timing.LOG_FULL_STUDY,
    "log-recent": timing.LOG_RECENT_STUDY,
    "forward": timing.FORWARD_STUDY,
}
LAYOUTS = {layout.name: layout for layout in (RateLayout(), PanelLayout())}
WEIGHT_TABLES = ("weight_history", "weight_updates")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    options.job(build_session(), options)


def _run_ingest_bars(spark: SparkSession, options: argparse.Namespace) -> None:
    """Type the downloaded price files of the table bar_files."""
    ingest.ingest_bars(read_table(spark, options.source, "bar_files"), options.out)


def _run_ingest_workbooks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Type a folder of xlsx files."""
    ingest.ingest_workbook_folder(
        spark, options.source, LAYOUTS[options.layout], options.out
    )


def _run_build_features(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the labelled features of the tables bar_files, workbooks and market_bars."""
    tables = ("bar_files", "workbooks", "market_bars")
    build_feature_table(
        *(read_table(spark, options.source, name) for name in tables), options.out
    )


def _run_market_timing(spark: SparkSession, options: argparse.Namespace) -> None:
    """Tune, stack and backtest timing models on the tables market_bars and rate_sheet."""
    study = STUDIES[options.study]
    if options.assets:
        spec = dataclasses.replace(study.spec, assets=tuple(options.assets))
        study = dataclasses.replace(study, spec=spec)
    run_study = run_study_per_asset if options.per_asset else timing.run_pooled_study
    run_study(*read_timing_inputs(spark, options.source), options.out, study)


def _run_screen(spark: SparkSession, options: argparse.Namespace) -> None:
    """Pick stocks from the tables stock_prices and bond_yields."""
    inputs = read_stock_inputs(spark, options.source)
    group_cols = MARKET_KEY if options.by_market else ()
    allocation.screen_universes(
        *inputs, options.out, group_cols, _screen_from_options(options)
    )


def _run_allocate_markets(spark: SparkSession, options: argparse.Namespace) -> None:
    """Screen every market of the table stock_prices, and store the weights of its picks."""
    inputs = read_stock_inputs(spark, options.source)
    allocation.allocate_markets(
        *inputs,
        options.out,
        _screen_from_options(options),
        _allocation_from_options(options),
    )


def _run_allocate_baskets(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the weights of every basket of the table basket_members."""
    members = read_table(spark, options.source, "basket_members")
    inputs = read_stock_inputs(spark, options.source)
    config = _allocation_from_options(options)
    allocation.allocate_baskets(
        members, *inputs, options.out, config, options.only_missing, options.unsolved
    )


def _run_backtest_baskets(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare what the portfolios of every basket earned with the index and with cash."""
    members = read_table(spark, options.source, "basket_members")
    inputs = read_stock_inputs(spark, options.source)
    allocation.backtest_baskets(
        members, *inputs, options.out, _allocation_from_options(options)
    )


def _run_update_weights(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply the table weight_updates to the stored weights, which start as weight_history."""
    tables = (read_table(spark, options.source, name) for name in WEIGHT_TABLES)
    ingest.update_weight_history(*tables, options.out)


def _run_list_trades(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the trades and turnover that the tables weight_history and weight_updates call for."""
    tables = (
        read_table(spark, options.source, name)
        for name in (*WEIGHT_TABLES, "stock_prices")
    )
    allocation.write_trades_and_turnover(*tables, options.out)


def _run_allocate_workbooks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Screen every price workbook of a folder, and store the weights of its picks."""
    configs = _screen_from_options(options), _allocation_from_options(options)
    allocation.allocate_workbook_folder(spark, options.source, options.out, *configs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketloom")
    subparsers = parser.add_subparsers(title="jobs", required=True)

    def add_command(name: str, job: Callable) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.add_argument("source", help="folder of the inputs")
        command.add_argument("out", help="folder for the outputs")
        command.set_defaults(job=job)
        return command

    add_command("ingest-bars", _run_ingest_bars)
    command = add_command("ingest-workbooks", _run_ingest_workbooks)
    command.add_argument("--layout", choices=LAYOUTS, required=True)

    add_command("features", _run_build_features)
    command = add_command("timing", _run_market_timing)
    command.add_argument("--study", choices=STUDIES, default="standard")
    command.add_argument(
        "--assets", type=int, nargs="+", metavar="ID", help="default: all"
    )
    command.add_argument(
        "--per-asset", action="store_true", help="fit each asset on its own"
    )

    command = add_command("screen", _run_screen)
    command.add_argument(
        "--by-market", action="store_true", help="screen each market on its own"
    )
    _add_screen_options(command)

    command = add_command("allocate-baskets", _run_allocate_baskets)
    command.add_argument(
        "--only-missing", action="store_true", help="skip dates already stored"
    )
    command.add_argument(
        "--unsolved", metavar="FOLDER", help="list dates without a frontier here"
    )
    _add_allocation_options(command, allocation.ROLLING_ALLOCATION)

    _add_allocation_options(
        add_command("backtest-baskets", _run_backtest_baskets),
        allocation.ROLLING_ALLOCATION,
    )
    add_command("update-weights", _run_update_weights)
    add_command("trades", _run_list_trades)

    command = add_command("allocate-markets", _run_allocate_markets)
    _add_screen_options(command)
    _add_allocation_options(command, allocation.ROLLING_ALLOCATION)

    command = add_command("allocate-workbooks", _run_allocate_workbooks)
    _add_screen_options(command)
    _add_allocation_options(command, allocation.LATEST_ALLOCATION)
    return parser


def _add_date_range_option(
    command: argparse.ArgumentParser, flag: str, default: DateRange | RebalanceSchedule
) -> None:
    command.add_argument(
        flag,
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
        default=(default.start, default.end),
        help=f"default: {default.start} {default.end}",
    )


def _add_int_option(command: argparse.ArgumentParser, flag: str, default: int) -> None:
    command.add_argument(
        flag, type=int, default=default, metavar="N", help=f"default: {default}"
    )


def _add_screen_options(command: argparse.ArgumentParser) -> None:
    _add_date_range_option(command, "--screen-dates", ScreenConfig.span)
    _add_int_option(command, "--shortlist", ScreenConfig.shortlist)
    _add_int_option(command, "--picks", ScreenConfig.picks)


def _screen_from_options(options: argparse.Namespace) -> ScreenConfig:
    return ScreenConfig(
        DateRange(*options.screen_dates), options.shortlist, options.picks
    )


def _add_allocation_options(
    command: argparse.ArgumentParser, default: AllocationConfig
) -> None:
    _add_date_range_option(command, "--rebalance-dates", default.schedule)
    _add_int_option(command, "--step-months", default.schedule.step_months)
    _add_int_option(command, "--lookback-years", default.schedule.lookback_years)
    _add_int_option(command, "--points", default.points)


def _allocation_from_options(options: argparse.Namespace) -> AllocationConfig:
    schedule = RebalanceSchedule(
        *options.rebalance_dates, options.step_months, options.lookback_years
    )
    return AllocationConfig(schedule, options.points)
