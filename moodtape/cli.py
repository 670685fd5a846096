"""Refresh, audit and report on daily price bars and market sentiment."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from moodtape import schemas
from moodtape.operators.bars import HISTORY_START
from moodtape.operators.market import DEFAULT_MOMENTUM_DAYS
from moodtape.operators.scope import DEFAULT_LOOKBACK_DAYS
from moodtape.operators.validation import EmptyInputError
from moodtape.plans import alerts, audit, intake, publish, refresh, reports, updates
from moodtape.plans.panels import PANELS, PanelSelection
from moodtape.queries.catalog import QUERIES
from moodtape.session import build_session
from moodtape.sources.bar_files import FORMAT_OPTIONS
from moodtape.sources.database import Database
from moodtape.sources.feeds import Feeds
from moodtape.sources.scratch import create_small_dataframe
from moodtape.sources.store import MissingTableError, Store
from moodtape.streaming import liquidity, monitors, prices, sentiment
from moodtape.streaming.runner import read_landing

log = logging.getLogger("moodtape")


class UsageError(ValueError):
    """Raised when command-line arguments are missing or incompatible."""


class CommandContext:
    """Parsed arguments for one CLI invocation, with access to its Spark session, feeds and store."""

    def __init__(self, args: Namespace):
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @property
    def feeds(self) -> Feeds:
        if not self.args.input:
            raise UsageError("give --input, the folder of feeds")
        return Feeds(self.spark, self.args.input)

    @property
    def store(self) -> Store:
        if not self.args.store:
            raise UsageError("give --store, the folder of stored tables")
        return Store(self.spark, self.args.store)

    @property
    def tracked(self) -> DataFrame:
        if self.args.symbols:
            return create_small_dataframe(
                self.spark, "symbol string", [(symbol,) for symbol in self.args.symbols]
            )
        return self.feeds.tracked_symbols

    @property
    def watchlists(self) -> DataFrame | None:
        return None if self.args.no_reports else self.feeds.watchlists

    def landing(self, name: str) -> DataFrame:
        """Read the named feed as a streaming DataFrame."""
        options = (
            {"maxFilesPerTrigger": self.args.max_files} if self.args.max_files else {}
        )
        return read_landing(
            self.spark, self.feeds.path(name), schemas.FEED_SCHEMAS[name], **options
        )

    def deliver(self, df: DataFrame) -> None:
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            df.show(self.args.rows, truncate=False)


def time_in_utc(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _refresh(run: CommandContext) -> None:
    """Rebuild the three data tables from landed bars and the sentiment feed."""
    refresh.full_refresh(
        run.store,
        run.feeds.price_bars,
        run.feeds.sentiment_feed,
        run.tracked,
        run.args.start,
    )


def _refresh_from_responses(run: CommandContext) -> None:
    """Rebuild the three data tables from raw API responses."""
    responses = run.feeds.price_downloads, run.feeds.sentiment_payloads
    refresh.refresh_from_responses(run.store, *responses, run.tracked, run.args.start)


def _refresh_from_files(run: CommandContext) -> None:
    """Rebuild the three data tables from folders of landed bar files and sentiment responses."""
    bar_folders = {
        file_format: folder
        for file_format in FORMAT_OPTIONS
        if (folder := getattr(run.args, file_format))
    }
    if not bar_folders:
        raise UsageError("give at least one of --csv, --json and --parquet")
    refresh.refresh_from_files(
        run.store, bar_folders, run.args.answers, run.tracked, run.args.start
    )


def _append(run: CommandContext) -> None:
    """Append price updates newer than each symbol's latest stored date."""
    updates.incremental_refresh(
        run.store, run.feeds.price_updates, run.tracked, run.args.start
    )


def _correct(run: CommandContext) -> None:
    """Upsert corrected, late-arriving and new bars into the stored tables."""
    updates.upsert_price_corrections(
        run.store, run.feeds.price_updates, run.tracked, run.args.start
    )


def _load_sentiment(run: CommandContext) -> None:
    """Overwrite the stored sentiment scores and recompute the affected dates."""
    intake.load_sentiment(run.store, run.feeds.sentiment_feed)


def _restate(run: CommandContext) -> None:
    """Apply the latest sentiment history to the stored tables."""
    updates.restate_sentiment(run.store, run.feeds.sentiment_payloads)


def _merge_sentiment(run: CommandContext) -> None:
    """Merge all archived sentiment payloads into the stored scores."""
    updates.merge_sentiment_payloads(run.store, run.feeds.sentiment_payloads)


def _validate(run: CommandContext) -> None:
    """Split the landed bars into an accepted and a quarantine table."""
    intake.validate_bars(run.store, run.feeds.price_bars)


def _unpack(run: CommandContext) -> None:
    """Parse raw price and sentiment responses into typed, request outcome and quarantine tables."""
    intake.fetch_prices(run.store, run.feeds.price_downloads)
    intake.parse_downloads(run.store, run.feeds.price_downloads)
    intake.unpack_payloads(run.store, run.feeds.sentiment_payloads)


def _audit(run: CommandContext) -> None:
    """Run data quality checks on the stored tables and append the results to the audit log."""
    audit.run_audit(run.store, run.args.at).show(truncate=False)


def _import_audit_log(run: CommandContext) -> None:
    """Seed the store's audit log with historical audits from the feeds."""
    audit.adopt_audit_log(run.store, run.feeds.audit_log)


def _nightly(run: CommandContext) -> None:
    """Refresh, audit, rebuild the reports and release. To resume an interrupted run, pass the same --at."""
    feeds = run.feeds.price_bars, run.feeds.sentiment_feed
    audit.nightly_run(
        run.store, *feeds, run.tracked, run.args.at, run.args.start, run.watchlists
    )


def _release(run: CommandContext) -> None:
    """Audit, rebuild the reports and release after any load. To resume an interrupted run, pass the same --at."""
    audit.release_dashboard(run.store, run.watchlists, run.args.at)


def _rebuild_reports(run: CommandContext) -> None:
    """Rebuild all watchlist reports for preview, without releasing them."""
    reports.write_reports(run.store, run.feeds.watchlists)


def _enqueue_alerts(run: CommandContext) -> None:
    """Add failed checks from newly published audits to the alert outbox."""
    alerts.alert_on_audits(run.store)


def _export(run: CommandContext) -> None:
    """Export the combined history in chronological order and print the output path."""
    reports.write_chronological_export(
        run.store, run.store.read(schemas.COMBINED_METRICS)
    )
    print(*run.store.paths(reports.CHRONOLOGICAL_EXPORT))


def _publish(run: CommandContext) -> None:
    """Copy the three data tables and the audit log to a SQL database."""
    tables = {
        table.name: run.store.read(table, run.args.released)
        for table in schemas.DATA_TABLES
    }
    audit_log = run.store.read_or_empty(schemas.AUDIT_LOG, run.args.released)
    publish.publish_to_database(
        Database(run.spark, run.args.url), tables, audit_log
    ).show()


def _sql(run: CommandContext) -> None:
    """Run SQL against the four stored tables."""
    run.deliver(reports.analyst_sql(run.store, run.args.text, run.args.released))


def _query(run: CommandContext) -> None:
    """Run a named query against a feeds folder, or a dashboard panel against a store."""
    args = run.args
    panel_options = {
        "symbols": args.symbols,
        "lookback_days": args.lookback,
        "momentum_days": args.momentum,
    }
    overrides = {
        name: value for name, value in panel_options.items() if value is not None
    }
    if args.store and args.name in PANELS:
        run.deliver(
            PANELS[args.name](
                PanelSelection(run.store, released=args.released, **overrides)
            )
        )
    elif args.store or args.released or overrides:
        raise UsageError(
            f"these options need --store and one of: {', '.join(sorted(PANELS))}"
        )
    else:
        run.deliver(QUERIES[args.name](run.spark, run.feeds.folder))


def _list_queries(run: CommandContext) -> None:
    """List the named queries. Those marked with an asterisk can also run against a store."""
    for name, query in QUERIES.items():
        print(f"{name + '*' * (name in PANELS):30}{query.__doc__}")


def _show(run: CommandContext) -> None:
    """Read any stored table, such as a quarantine table, report or streaming output."""
    run.deliver(run.store.read(run.store.describe(run.args.table), run.args.released))


def _compact(run: CommandContext) -> None:
    """Compact the small files that appends have left in a table."""
    run.store.compact(run.store.describe(run.args.table))


def _list_unused_folders(run: CommandContext) -> None:
    """List the store's superseded folders for retention cleanup."""
    print(*run.store.unused_paths(), sep="\n")


def _seed_quotes(run: CommandContext) -> None:
    """Seed the latest quotes table from landed bars. The quotes stream then keeps it up to date."""
    prices.seed_latest_quotes(run.store, run.feeds.price_bars)


def _stream(run: CommandContext) -> None:
    """Run a streaming job that reads feeds from their landing folders."""
    job, *feed_names = STREAMS[run.args.job]
    options = {}
    if job is prices.stream_refresh:
        options = {"tracked": run.tracked, "start": run.args.start}
    elif job is prices.stream_volatility_alerts:
        options = {"watchlists": run.feeds.watchlists, "threshold": run.args.threshold}
    job(
        run.store, *map(run.landing, feed_names), every=run.args.every, **options
    ).awaitTermination()


STREAMS = {
    "refresh": (prices.stream_refresh, "price_bars"),
    "features": (prices.stream_append_features, "price_bars"),
    "volatility-alerts": (prices.stream_volatility_alerts, "price_bars"),
    "quotes": (prices.stream_latest_quotes, "price_updates"),
    "liquidity": (liquidity.stream_daily_liquidity, "price_bars"),
    "sentiment": (sentiment.stream_sentiment_index, "sentiment_payloads"),
    "sentiment-quarantine": (sentiment.stream_payload_quarantine, "sentiment_payloads"),
    "bar-sentiment": (
        sentiment.stream_bar_sentiment,
        "price_bars",
        "sentiment_payloads",
    ),
    "silences": (monitors.stream_feed_silences, "price_bars"),
    "landing-quality": (monitors.stream_landing_quality, "price_bars"),
    "alerts": (monitors.stream_audit_alerts, "audit_log"),
}

ARGUMENTS = {
    "--input": {"help": "folder of feeds"},
    "--store": {"help": "folder of stored tables"},
    "--symbols": {
        "nargs": "+",
        "help": "tickers (default: all that are tracked or stored)",
    },
    "--lookback": {
        "type": int,
        "help": f"days before the latest, 0 for all (default: {DEFAULT_LOOKBACK_DAYS})",
    },
    "--momentum": {
        "type": int,
        "help": f"days in the momentum window (default: {DEFAULT_MOMENTUM_DAYS})",
    },
    "--threshold": {
        "type": float,
        "default": prices.VOLATILITY_ALERT_THRESHOLD,
        "help": "volatility above which to alert",
    },
    **{
        f"--{name}": {"help": f"folder of bars as {name} files"}
        for name in FORMAT_OPTIONS
    },
    "--answers": {
        "required": True,
        "help": "folder of sentiment answers, named by number as in 17.json",
    },
    "--no-reports": {
        "action": "store_true",
        "help": "release the tables alone; needs no watchlists",
    },
    "--start": {
        "type": date.fromisoformat,
        "default": HISTORY_START,
        "help": "first day to load",
    },
    "--at": {
        "type": time_in_utc,
        "default": "now",
        "help": "UTC time of the run (default: now)",
    },
    "--released": {
        "action": "store_true",
        "help": "read the tables as last released to dashboards",
    },
    "--url": {"required": True, "help": "JDBC address of the database"},
    "--output": {
        "help": "new folder for the whole result as Parquet (default: print its first rows)"
    },
    "--rows": {"type": int, "default": 20, "help": "number of rows to print"},
    "--every": {
        "help": "interval such as '5 minutes' (default: take what has landed, then end)"
    },
    "--max-files": {"help": "most files per batch"},
    "text": {"help": "Spark SQL"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "see the queries command"},
    "job": {"choices": STREAMS},
    "table": {"help": "name of a stored table"},
}

_READ_ARGS = ["--store", "--released", "--output", "--rows"]
_LOAD_ARGS = ["--input", "--store", "--symbols", "--start"]
COMMANDS: dict[str, tuple[Callable[[CommandContext], None], list[str]]] = {
    "refresh": (_refresh, _LOAD_ARGS),
    "refresh-from-responses": (_refresh_from_responses, _LOAD_ARGS),
    "refresh-from-files": (
        _refresh_from_files,
        [*_LOAD_ARGS, "--csv", "--json", "--parquet", "--answers"],
    ),
    "append": (_append, _LOAD_ARGS),
    "correct": (_correct, _LOAD_ARGS),
    "load-sentiment": (_load_sentiment, ["--input", "--store"]),
    "restate": (_restate, ["--input", "--store"]),
    "merge-sentiment": (_merge_sentiment, ["--input", "--store"]),
    "validate": (_validate, ["--input", "--store"]),
    "unpack": (_unpack, ["--input", "--store"]),
    "audit": (_audit, ["--store", "--at"]),
    "adopt-log": (_import_audit_log, ["--input", "--store"]),
    "nightly": (_nightly, [*_LOAD_ARGS, "--at", "--no-reports"]),
    "release": (_release, ["--input", "--store", "--at", "--no-reports"]),
    "alerts": (_enqueue_alerts, ["--store"]),
    "reports": (_rebuild_reports, ["--input", "--store"]),
    "export": (_export, ["--store"]),
    "publish": (_publish, ["--store", "--url", "--released"]),
    "sql": (_sql, ["text", *_READ_ARGS]),
    "seed-quotes": (_seed_quotes, ["--input", "--store"]),
    "stream": (_stream, ["job", *_LOAD_ARGS, "--every", "--max-files", "--threshold"]),
    "query": (
        _query,
        ["name", "--input", *_READ_ARGS, "--symbols", "--lookback", "--momentum"],
    ),
    "queries": (_list_queries, []),
    "show": (_show, ["table", *_READ_ARGS]),
    "compact": (_compact, ["table", "--store"]),
    "unused": (_list_unused_folders, ["--store"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 if the input is empty or a table is missing."""
    parser = ArgumentParser(prog="moodtape", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(CommandContext(args))
    except UsageError as error:
        parser.error(str(error))
    except (EmptyInputError, MissingTableError) as error:
        log.error("%s", error)
        return 1
    return 0
