"""Run one report and publish it as a typed table or as text, along with a run log."""

from collections.abc import Callable
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from querytoll.catalog import query
from querytoll.operators.lineage import new_folder
from querytoll.plans.parameters import (
    DEFAULT_CLOCK,
    DEFAULT_PARAMETERS,
    Clock,
    ReportParameters,
)
from querytoll.plans.printing import format_groups, printable_groups
from querytoll.plans.report import (
    REPORT_COLUMNS,
    build_report,
    filter_to_window,
    find_empty_feeds,
)
from querytoll.plans.windows import resolve_window
from querytoll.session import run_concurrently
from querytoll.sources.files import Folder
from querytoll.sources.printed import read_numbered, write_printed
from querytoll.sources.published import publish, new_run_name
from querytoll.sources.tables import Feeds


class RunLog:
    """The log of one run. As a context manager, it logs any exception and always writes its file to `logs/` on exit."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.text = ""
        self._folder = Folder(spark, output_dir)
        self._name = new_run_name()

    def note(self, level: str, message: str) -> None:
        """Append a log line at the given `level`: Info, Warning or Error."""
        self.text += f"{level}:: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ} {' '.join(message.splitlines())}\n"

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self, exc_type: type | None, exc_value: BaseException | None, traceback: object
    ) -> None:
        if exc_value is not None:
            self.note("Error", f"failed: {exc_value}")
        self._folder.create_text(f"logs/{self._name}.log", self.text)


def _publish_report(
    write: Callable[[str], None],
    feeds: Feeds,
    parameters: ReportParameters,
    clock: Clock,
    path: str,
    log: RunLog,
) -> None:
    """Publish the output of `write` to `path`, and concurrently check for feeds with no rows in the window."""
    spark = feeds.log.sparkSession

    def warn_on_empty_feeds() -> None:
        for name in find_empty_feeds(feeds, window_begin, window_end):
            log.note(
                "Warning",
                f"{name} has no rows in the window, so the report may be incomplete",
            )

    log.note("Info", f"started with {clock} and {parameters}")
    window_begin, window_end = resolve_window(
        parameters.begin_time, parameters.end_time, clock.now
    )
    log.note("Info", f"window {window_begin} through {window_end}")
    run_concurrently(spark, warn_on_empty_feeds, lambda: publish(spark, path, write))
    log.note("Info", f"report written to {path}")


def run_report(
    feeds: Feeds, parameters: ReportParameters, clock: Clock, output_dir: str
) -> DataFrame:
    """Publish the typed report as plain Parquet to `report/`, replacing the previous report, and read it back."""
    spark = feeds.log.sparkSession
    path = f"{output_dir}/report"

    def write(folder: str) -> None:
        build_report(feeds, parameters, clock).write.parquet(folder)

    with RunLog(spark, output_dir) as log:
        _publish_report(write, feeds, parameters, clock, path, log)
    return spark.read.parquet(path)


def publish_printed_report(
    feeds: Feeds,
    parameters: ReportParameters,
    clock: Clock,
    path: str,
    log: RunLog,
    half_up: bool = False,
) -> None:
    """Publish the report as text to `path`, replacing the previous report. See `format_groups` for `half_up`."""

    def write(folder: str) -> None:
        groups = printable_groups(
            filter_to_window(feeds, parameters, clock), parameters
        )
        write_printed(format_groups(groups, parameters, half_up=half_up), folder)

    _publish_report(write, feeds, parameters, clock, path, log)


def run_printed_report(
    feeds: Feeds,
    parameters: ReportParameters,
    clock: Clock,
    output_dir: str,
    half_up: bool = False,
) -> DataFrame:
    """Publish the report as text to `printed/`, and read it back with each record's `row_num`."""
    spark = feeds.log.sparkSession
    path = f"{output_dir}/printed"
    with RunLog(spark, output_dir) as log:
        publish_printed_report(feeds, parameters, clock, path, log, half_up)
    return read_numbered(spark, path, REPORT_COLUMNS)


@query
def expensive_statement_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
    parameters: ReportParameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Run the main report. By default, list each execution from the two days before today, longest statement first."""
    return run_report(
        Feeds.read(spark, data_dir),
        parameters,
        clock,
        output_dir or new_folder(spark, "report"),
    )


@query
def printed_report_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
    parameters: ReportParameters = DEFAULT_PARAMETERS,
    half_up: bool = False,
) -> DataFrame:
    """Write the main report in its delivery format, headerless text with padded numbers, and read it back."""
    output_dir = output_dir or new_folder(spark, "printed-report")
    return run_printed_report(
        Feeds.read(spark, data_dir), parameters, clock, output_dir, half_up
    )
