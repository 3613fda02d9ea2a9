"""Command line for the jobs: ``python -m shelfindex --data TABLES --warehouse OUT <job> [options]``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from shelfindex.errors import MissingInput, ShelfIndexError
from shelfindex.jobs import (
    backfill,
    consolidation,
    daily_archives,
    daily_baskets,
    daily_offers,
    full_report,
    importing,
    month_report,
    period_series,
    stored_baskets,
    wide_files,
)
from shelfindex.method import DEFAULT_METHOD, STRICT_METHOD
from shelfindex.panel import Panel
from shelfindex.session import build_session
from shelfindex.sources import daily, inbox, wide
from shelfindex.sources.catalog import Catalog
from shelfindex.storage.warehouse import Warehouse
from shelfindex.streaming.archive_loader import ArchiveLoader
from shelfindex.streaming.arrivals import read_input_stream
from shelfindex.streaming.basket_refresh import BasketRefresh
from shelfindex.streaming.feed_monitor import FeedMonitor
from shelfindex.streaming.latest_prices import LatestPrices

STREAMS = {
    job.name: job for job in (ArchiveLoader, BasketRefresh, FeedMonitor, LatestPrices)
}


@dataclass(frozen=True)
class Commands:
    """One method per command. Each returns the rows to show, and its docstring is its help."""

    panel: Panel
    warehouse: Warehouse

    def import_files(
        self, wide_source: str, daily_source: str, shapes: str | None
    ) -> DataFrame:
        """Import delivered wide files, daily archives, master workbooks and shapes as input tables."""
        files = self.panel.tables["inbox_files"]
        importing.import_prices(self.panel, self.warehouse, wide_source)
        importing.import_daily_feed(files, self.warehouse, daily_source)
        importing.import_sheets(files, self.warehouse)
        if shapes:
            importing.import_shapes(self.warehouse, shapes)
        return importing.read_imported_tables(self.warehouse)["price_files"].select(
            "archive_name", "file_name"
        )

    def import_tables(self, folder: str) -> DataFrame:
        """Import a folder's price_lines and price_files tables, so that jobs read only the lines they need."""
        given = Catalog(self.panel.spark, folder)
        given.require("price_lines", "price_files")
        panel = self.panel.with_prices(given["price_lines"], given["price_files"])
        return (
            importing.import_price_tables(panel, self.warehouse)
            .tables["price_files"]
            .select("file_name", "factor")
        )

    def periods(self, period: list[str] | None) -> DataFrame:
        """Process semester or year archives into baskets and series."""
        period_series.process_periods(self.panel, self.warehouse, period)
        return self.status()

    def backfill(self, stop_after: int | None) -> DataFrame:
        """Process every period that has not completed yet."""
        backfill.backfill(self.panel, self.warehouse, stop_after)
        return self.status()

    def status(self) -> DataFrame:
        """Show the available periods and how their last run ended."""
        return backfill.get_period_status(self.panel, self.warehouse).orderBy("period")

    def consolidate(self, base_month: str | None) -> DataFrame:
        """Join the processed periods and compare them with the official index."""
        bundle = consolidation.consolidate(self.panel, self.warehouse, base_month)
        return bundle.read(
            "comparison" if "comparison" in bundle.names() else "national"
        ).orderBy("month")

    def month_report(self, month: str | None) -> DataFrame:
        """Write a month's rankings, summary and map from its two files."""
        month = month_report.report_month(self.panel, self.warehouse, month)
        return month_report.month_reports(self.warehouse).table("summary").read([month])

    def baskets(self, source: str | None) -> DataFrame:
        """Value the price lines, or delivered wide files directly, into the basket table."""
        if source is None:
            table = stored_baskets.store_baskets(self.panel, self.warehouse)
        else:
            table = wide_files.load_baskets_from_files(
                self.panel, self.warehouse, self._files_at(source)
            )
        return table.read().groupBy("month").count().orderBy("month")

    def rankings(self, month: str | None) -> DataFrame:
        """Publish a month's rankings from the basket table."""
        return stored_baskets.publish_rankings(
            self.panel, self.warehouse, month
        ).orderBy("report", "ranking")

    def store_map(self, month: str | None) -> DataFrame:
        """Publish a month's store map layer from the basket table."""
        return stored_baskets.publish_store_map(self.panel, self.warehouse, month)

    def province_map(self, month: str | None) -> DataFrame:
        """Publish a month's province map layer."""
        return full_report.publish_province_map(self.panel, self.warehouse, month).drop(
            "rings"
        )

    def assortment_index(self, first_month: str | None) -> DataFrame:
        """Publish the chained index of everything the stores sell, in total and per department."""
        index = full_report.publish_assortment_index(
            self.panel, self.warehouse, first_month
        )
        return index.filter("group_level = 'total'").orderBy("month")

    def revisions(self) -> DataFrame:
        """Show per month how many baskets the last write to the basket table added, removed or revised."""
        revised = stored_baskets.get_latest_changes(
            stored_baskets.get_basket_table(self.warehouse)
        )
        return revised.groupBy("month", "revision").count().orderBy("month", "revision")

    def report(self) -> DataFrame:
        """Export the seven-table report as CSV."""
        return full_report.compute_control_totals(
            full_report.export_report(self.panel, self.warehouse)
        )

    def daily_archives(self, source: str, label: str | None) -> DataFrame:
        """Unpack and enrich one daily archive or a folder of them."""
        return daily_archives.process_archives(
            self.panel, self.warehouse, self._files_at(source), label
        )

    def product_universe(self, source: str, day: str | None) -> DataFrame:
        """Export the products on sale according to the daily archives."""
        exports = daily_archives.export_product_coverage(
            self.panel, self.warehouse, self._files_at(source), day
        )
        return exports.table("products").read()

    def daily_provinces(self, day: date | None) -> DataFrame:
        """Rank the provinces on each day of the daily feed."""
        return (
            daily_baskets.rank_provinces(self.panel, self.warehouse, day)
            .read()
            .orderBy("price_date", "ranking")
        )

    def daily_offers(self, day: date | None) -> DataFrame:
        """Publish the offers of each day of the daily feed."""
        return daily_offers.publish_offers(self.panel, self.warehouse, day).read()

    def stream(self, job: str, landing: str, every: str | None) -> DataFrame:
        """Apply the Parquet files that have landed in a folder since the last run."""
        consumer = STREAMS[job](self.panel, self.warehouse)
        consumer.start(
            read_input_stream(self.panel.spark, consumer.input_table, landing), every
        ).awaitTermination()
        return consumer.result()

    def _files_at(self, source: str) -> DataFrame:
        files = self.panel.tables["inbox_files"].filter(inbox.at(source))
        if files.isEmpty():
            raise MissingInput(f"the inbox has no file at {source}")
        return files


def calendar_month(text: str) -> str:
    """An argument as ``yyyy-MM``; anything that is not a month is refused."""
    return f"{datetime.strptime(text, '%Y-%m'):%Y-%m}"


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfindex", description="Jobs of the basket price index."
    )
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--warehouse",
        required=True,
        help="folder for outputs; tables imported there override --data",
    )
    parser.add_argument(
        "--inbox",
        help="folder of delivered files, read instead of the inbox_files table",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="drop web and mislocated stores, and rescale weights",
    )
    parser.add_argument(
        "--show", type=int, default=40, help="how many result rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(run: Callable[..., DataFrame], **options: dict) -> None:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        for name, settings in options.items():
            sub.add_argument(f"--{name.replace('_', '-')}", **settings)
        sub.set_defaults(run=run, option_names=list(options))

    month = {
        "type": calendar_month,
        "metavar": "YYYY-MM",
        "help": "default: the latest",
    }
    archives = {
        "default": daily.FOLDER,
        "help": "an archive or a folder inside the inbox",
    }
    command(
        Commands.import_files,
        wide_source={**archives, "default": wide.FOLDER},
        daily_source=archives,
        shapes={"help": "a GeoJSON file"},
    )
    command(
        Commands.import_tables,
        folder={"required": True, "help": "a folder of input tables"},
    )
    command(
        Commands.periods, period={"nargs": "+", "help": "such as 2024A; default: all"}
    )
    command(
        Commands.backfill,
        stop_after={"type": int, "help": "stop once this many periods have completed"},
    )
    command(Commands.status)
    command(
        Commands.consolidate,
        base_month={**month, "help": f"default: {DEFAULT_METHOD.base_month}"},
    )
    command(
        Commands.month_report,
        month={**month, "help": "default: the month before the latest delivery"},
    )
    command(Commands.baskets, source={**archives, "default": None})
    command(Commands.rankings, month=month)
    command(Commands.store_map, month=month)
    command(Commands.province_map, month=month)
    command(
        Commands.assortment_index,
        first_month={**month, "help": f"default: {DEFAULT_METHOD.base_month}"},
    )
    command(Commands.revisions)
    command(Commands.report)
    command(
        Commands.daily_archives,
        source=archives,
        label={"help": "default: each archive's name"},
    )
    command(
        Commands.product_universe,
        source=archives,
        day={"metavar": "YYYY-MM-DD", "help": "default: all"},
    )
    for daily_job in (Commands.daily_provinces, Commands.daily_offers):
        command(
            daily_job,
            day={
                "type": date.fromisoformat,
                "metavar": "YYYY-MM-DD",
                "help": "default: all",
            },
        )
    command(
        Commands.stream,
        job={"choices": list(STREAMS), "required": True},
        landing={"required": True, "help": "the folder in which files arrive"},
        every={"help": "keep running and poll at this interval, such as '5 minutes'"},
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and show its result. Returns 1, with a message, if its input is missing or unusable."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfindex").setLevel(logging.INFO)

    spark = build_session()
    warehouse = Warehouse(spark, arguments.warehouse)
    method = STRICT_METHOD if arguments.strict else DEFAULT_METHOD
    panel = Panel.open(spark, arguments.data, method).replacing(
        **importing.read_imported_tables(warehouse)
    )
    options = {name: getattr(arguments, name) for name in arguments.option_names}
    try:
        if arguments.inbox:
            panel = panel.replacing(
                inbox_files=inbox.read_folder(spark, arguments.inbox)
            )
        arguments.run(Commands(panel, warehouse), **options).show(
            arguments.show, truncate=40
        )
    except ShelfIndexError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
