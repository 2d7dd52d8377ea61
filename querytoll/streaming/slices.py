"""The time-sliced report, updated incrementally from the log stream."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from querytoll.catalog import query
from querytoll.functions.clock import QUARTER_HOUR_S, slice_start
from querytoll.operators.joins import ROW_INDEX
from querytoll.operators.lineage import new_folder
from querytoll.operators.sieves import BloomFilter
from querytoll.operators.timeline import TimeBlocks
from querytoll.plans.dimensions import TIME, Dimension
from querytoll.plans.measures import CostPlan, hot_join_keys
from querytoll.plans.network import MESSAGE_KEY, message_totals
from querytoll.plans.parameters import ReportParameters
from querytoll.sources.stored import StoredTable, distinct_values
from querytoll.sources.tables import read_table, with_row_index
from querytoll.streaming.running import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    update_table,
    await_termination,
    union_with_stored_dates,
)

HOSTS_BY_QUARTER_HOUR = ReportParameters(
    aggregate_by="TIME,HOST", time_aggregate_by=f"TS{QUARTER_HOUR_S}"
)


class _MessageTotalsCache:
    """Per-message totals of the static network timings, cached in `messages/` and range-partitioned by connection id.

    The cache is built on first use, and rebuilt only if the timing row count has changed on a later start.
    """

    def __init__(self, network: DataFrame, output_dir: str) -> None:
        self._network = network
        self._path = f"{output_dir}/messages"

    @cached_property
    def _table(self) -> StoredTable:
        table = StoredTable(self._network.sparkSession, self._path, "block")
        timing_count = self._network.count()
        if table.progress.get("timings") != timing_count:
            blocks = TimeBlocks.of(self._network, col("connection_id"))
            totals = blocks.assign(message_totals(self._network), "connection_id")
            table.replace(totals, timings=timing_count, borders=blocks.borders)
        return table

    def of(self, batch: DataFrame) -> DataFrame:
        """Read only the partitions covering the batch's connections, then apply a Bloom filter of its message keys."""
        batch_blocks = TimeBlocks(self._table.progress["borders"]).assign(
            batch.select("connection_id"), "connection_id"
        )
        totals = self._table.read(distinct_values(batch_blocks, "block")).drop("block")
        return BloomFilter.of(batch, [MESSAGE_KEY]).sift(totals, MESSAGE_KEY)


@dataclass(frozen=True)
class StreamingSliceReport:
    """A report stored in `slices/`, using the filters, dimensions and slice length of `parameters`.

    The table stores the partial aggregates for the report `columns`, so each batch is merged in incrementally.
    """

    output_dir: str
    parameters: ReportParameters = HOSTS_BY_QUARTER_HOUR
    columns: Sequence[str] = ("executions", "elapsed_ms", "cpu_ms", "srv_per_exec_ms")

    def __post_init__(self) -> None:
        if not self.parameters.slice_seconds:
            raise ValueError(
                f"time_aggregate_by must be TS<seconds>, not {self.parameters.time_aggregate_by!r}"
            )

    def start(
        self, log: DataFrame, network: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start updating the report from the `log` stream, joined to the static table `network`."""
        table = self._table(log.sparkSession)
        cost_plan = self._costing()
        message_cache = _MessageTotalsCache(network, self.output_dir)
        group_keys = {
            "slice_start": slice_start("start_time", self.parameters.slice_seconds),
            "slice_date": slice_start("start_time", self.parameters.slice_seconds).cast(
                "date"
            ),
            **{
                dimension.key: expr(dimension.value) for dimension in self._dimensions()
            },
        }

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Skip the cache for the first batch: it is the backlog, which needs most of the timings anyway.
            timings = message_cache.of(batch) if table.exists else network
            batch_totals = cost_plan.merge(
                cost_plan.per_row(batch, timings, hot_join_keys(batch)),
                list(group_keys),
            )
            table.replace_partitions(
                cost_plan.merge(
                    union_with_stored_dates(batch_totals, table), list(group_keys)
                ),
                batch=batch_id,
            )

        # Prune columns up front, because Spark can't see which ones `process_batch` will use.
        required_columns = [
            column
            for column in log.columns
            if column in (*cost_plan.log_columns, ROW_INDEX)
        ]
        return update_table(
            self.parameters.select(log)
            .withColumns(group_keys)
            .select(*group_keys, *required_columns),
            table,
            process_batch,
            pace,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current report, including time slices that are still incomplete."""
        labels = (
            dimension.kept_label().alias(dimension.column)
            for dimension in self._dimensions()
        )
        return (
            self._costing()
            .finish(self._table(spark).read())
            .select("slice_start", *labels, *self.columns)
        )

    def _table(self, spark: SparkSession) -> StoredTable:
        return StoredTable(spark, f"{self.output_dir}/slices", "slice_date")

    def _costing(self) -> CostPlan:
        return CostPlan(
            self.columns, self.parameters.text_length, self.parameters.whole_texts
        )

    def _dimensions(self) -> list[Dimension]:
        return [
            dimension
            for dimension in self.parameters.dimensions
            if dimension is not TIME
        ]


@query
def stream_time_slices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parameters: ReportParameters = HOSTS_BY_QUARTER_HOUR,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Return each host's load and network time per quarter hour, including all late-arriving rows."""
    report = StreamingSliceReport(output_dir or new_folder(spark, "slices"), parameters)
    log = with_row_index(read_stream(spark, data_dir, "statement_log", pace))
    await_termination(
        report.start(log, read_table(spark, data_dir, "network_io"), pace)
    )
    return report.read(spark)
