"""Compute many saved reports in one pass, with shared scans and joins.

Each distinct filter value in the definitions is evaluated at scan time and stored as one bit of a per-row bitmask.
Rows selected by any definition are joined with the other feeds. For a large log, they are first materialised without
their SQL text, and only possible join matches are shuffled. Only then, right before the map-side aggregation, is
each row joined to the definitions whose time window and bitmask it matches. An invalid definition selects nothing
and doesn't affect the others.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property, reduce
from itertools import batched
from operator import and_, or_
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    struct,
    substr,
    when,
    xxhash64,
)

from querytoll.functions.clock import LONGEST_SPAN_S, moment, plus_seconds, slice_start
from querytoll.functions.counters import sum_columns
from querytoll.functions.fingerprints import FINGERPRINT, fingerprint
from querytoll.functions.time_labels import GRAIN_PATTERNS, pattern_fields, time_code
from querytoll.operators.joins import (
    ROW_INDEX,
    HotKeys,
    find_hot_keys,
    range_join,
    lookup,
)
from querytoll.operators.lineage import materialise
from querytoll.operators.ordering import SMALL_LIMIT, number_rows
from querytoll.operators.sieves import BloomFilter, store_by_bloom_match
from querytoll.operators.sizing import is_small, shuffle_partitions
from querytoll.plans.dimensions import DIMENSIONS
from querytoll.plans.locations import EXECUTION_ID, location_lists
from querytoll.plans.measures import MEASURES, CostPlan, hot_join_keys
from querytoll.plans.network import MESSAGE_KEY, message_totals
from querytoll.plans.parameters import FULL_TEXT_LENGTH, ORDER_COLUMNS, SLICE_PREFIX
from querytoll.plans.report import NUMBERED_COLUMNS
from querytoll.plans.selection import FILTERS, UNSET, prepare_for_filtering
from querytoll.plans.texts import VARIOUS, compared_text, with_short_text
from querytoll.plans.windows import with_windows
from querytoll.session import run_concurrently
from querytoll.sources.schemas import STATEMENT_VIEW, check_schema
from querytoll.sources.tables import Feeds

# Filter values are inlined into the query plan, so the number of definitions per pass is capped.
DEFINITIONS_PER_PASS = 500

_BITS_PER_WORD = 63
_GROUP_KEY = ("report_id", *(dim.key for dim in DIMENSIONS))
_SETTINGS = ("min_sql_text_length", "sql_text_output_length", "order_by", "result_rows")
_HAS_SMALL_LIMIT = f"(result_rows != {UNSET} AND result_rows <= {SMALL_LIMIT})"
# High-cardinality dimensions with long values, which compress poorly in a shuffle.
_WIDE_DIMENSIONS = [
    dim for dim in DIMENSIONS if dim.token in ("HASH", "SOURCE", "APP_USER", "BINDS")
]


class _Selection(NamedTuple):
    """A window in log time, the names and values of the `filters` that a row must pass, and their bitmasks."""

    earliest: datetime
    latest: datetime
    filters: tuple[tuple[str, Any], ...]
    needs: tuple[int, ...]

    def lies_within(self, other: Self) -> bool:
        is_contained = other.earliest <= self.earliest and self.latest <= other.latest
        return (
            self != other and is_contained and set(other.filters) <= set(self.filters)
        )

    def test(self, with_text: bool) -> Column:
        predicates = (
            FILTERS[name].test(value)
            for name, value in self.filters
            if with_text or name != "sql_pattern"
        )
        return reduce(and_, predicates, self._in_window())

    def test_bits(self) -> Column:
        predicates = (
            expr(f"{mask} & ~passes_{index} = 0")
            for index, mask in enumerate(self.needs)
            if mask
        )
        return reduce(and_, predicates, self._in_window())

    def _in_window(self) -> Column:
        return col("start_time").between(moment(self.earliest), moment(self.latest))


class SavedReports:
    """Rows of a `report_definitions` table, resolved once and ready to apply to a log; see `split_into_passes`."""

    def __init__(self, definitions: DataFrame) -> None:
        rows = definitions.select(*FILTERS, "result_rows").take(
            DEFINITIONS_PER_PASS + 1
        )
        if len(rows) > DEFINITIONS_PER_PASS:
            raise ValueError(
                f"one pass takes {DEFINITIONS_PER_PASS} definitions at most"
            )
        active_filters = (
            (name, row[name])
            for name, rule in FILTERS.items()
            for row in rows
            if row[name] != rule.off
        )
        self._words = list(batched(dict.fromkeys(active_filters), _BITS_PER_WORD))
        masks = self._bits("needs", lambda name, value: col(name) == value)
        resolved = _resolve_definitions(definitions, masks).withColumn(
            "time_fields", pattern_fields("time_pattern")
        )
        self._resolved = materialise(resolved)
        self._largest_cut = max(
            [0, *(row.result_rows for row in rows if row.result_rows <= SMALL_LIMIT)]
        )

    def windows(self) -> DataFrame:
        """Return each report's window and its `status`: ok, reversed or invalid."""
        return self._resolved.select(
            "report_id", "window_begin", "window_end", "status"
        )

    def rows_in_windows(self, log: DataFrame, among: str | None = None) -> DataFrame:
        """Return each log row once per report whose window contains it. `among` names a flag to filter reports by."""
        reports = self._resolved.filter(among) if among else self._resolved
        return range_join(log, "start_time", reports, "earliest", "latest")

    def selected_rows(self, log: DataFrame) -> DataFrame:
        """Return each log row once per report that selects it."""
        return self._pair(self._tested(log))

    def groups(self, feeds: Feeds) -> DataFrame:
        """Return the groups of every report, with `report_id`, the ten dimensions and `executions`."""
        row_costs = CostPlan(["executions"]).per_row(
            self._slimmed(feeds.log), feeds.network, hot_join_keys(feeds.log)
        )
        groups = self._group(self._keyed(row_costs), sum_columns("executions"))
        return groups.select(
            "report_id", *(dim.column for dim in DIMENSIONS), "executions"
        )

    def reports(self, feeds: Feeds) -> DataFrame:
        """Return all reports, each ranked by `row_num` and truncated to its own row limit.

        A log row can contribute to many reports, so only fixed-width values are aggregated. SQL texts and location
        lists are joined afterwards, for the groups that remain after the row limits.
        """
        cost_plan = CostPlan(MEASURES)
        filtered_feeds = self._sifted(feeds)
        messages, locations = run_concurrently(
            feeds.log.sparkSession,
            lambda: materialise(message_totals(filtered_feeds.network)),
            lambda: materialise(_non_null_location_lists(filtered_feeds.locations)),
        )
        unused_cols = set(feeds.log.columns) - {*STATEMENT_VIEW, ROW_INDEX}
        rows = _replace_text_with_fingerprint(
            self._slimmed(feeds.log.drop(*unused_cols))
        )
        if is_small(feeds.log):
            # No join shuffles a small log, so repartition it to spread the fan-out beyond its one or two scan tasks.
            rows = rows.repartition(shuffle_partitions(rows.sparkSession), "start_time")
            hot = hot_join_keys(feeds.log)
            pairs = self._keyed(
                cost_plan.per_row(_with_list_hash(rows, locations, hot), messages, hot)
            )
        else:
            pairs = self._shown_pairs(cost_plan, rows, messages, locations)
        groups = cost_plan.finish(
            self._group(
                pairs, [*sum_columns(*cost_plan.totals), *_placeholder_aggregates()]
            )
        )
        groups = materialise(
            groups.filter("sql_len >= min_sql_text_length").drop(
                "group_hash", *cost_plan.totals[1:]
            )
        )
        ranked = _rank_and_describe(groups, self._largest_cut, feeds.log, locations)
        return ranked.selectExpr("report_id", *NUMBERED_COLUMNS)

    def _sifted(self, feeds: Feeds) -> Feeds:
        """Pre-filter the feeds for the selected rows. Skipped as too costly if most of a large log is selected."""
        if not is_small(feeds.log):
            selected_count, total_count = feeds.log.agg(
                count_if(self._is_wanted(with_text=False)), F.count("*")
            ).first()
            if 2 * selected_count > total_count:
                return feeds
        return feeds.sifted_for(self._wanted(feeds.log, with_text=False))

    def _shown_pairs(
        self,
        cost_plan: CostPlan,
        rows: DataFrame,
        messages: DataFrame,
        locations: DataFrame,
    ) -> DataFrame:
        """Return the `rows` of a large log with costs and group keys (see `_keyed`), for the groups in the output.

        Filtering and hashing SQL text is expensive, so the rows are materialised once. Each join reads only the
        partitions it needs.
        """
        repeated_messages = materialise(messages.filter("timings > 1"))
        location_bloom = BloomFilter.of(locations, [[EXECUTION_ID]], "may_be_listed")
        message_bloom = BloomFilter.of(messages, [MESSAGE_KEY], "may_be_timed")
        repeated_bloom = BloomFilter.of(
            repeated_messages, [MESSAGE_KEY], "may_be_repeated"
        )
        probes = (
            (location_bloom, [EXECUTION_ID]),
            (message_bloom, MESSAGE_KEY),
            (repeated_bloom, MESSAGE_KEY),
        )
        rows = store_by_bloom_match(rows, *probes)
        hot = hot_join_keys(
            rows.filter(f"{location_bloom.flag} OR {message_bloom.flag}")
        )

        candidates, unmatched = location_bloom.split(rows, [EXECUTION_ID])
        joined = _with_list_hash(candidates, locations, hot)
        row_costs = _with_row_costs(
            cost_plan,
            unmatched.drop(EXECUTION_ID),
            messages,
            message_bloom,
            hot,
            joined,
        )
        return _filter_to_shown_groups(
            self._keyed(row_costs),
            self._shown_groups(rows, repeated_messages, repeated_bloom, hot),
        )

    def _shown_groups(
        self,
        df: DataFrame,
        repeated_messages: DataFrame,
        bloom_filter: BloomFilter,
        hot: HotKeys,
    ) -> DataFrame:
        """Return the `group_hash` of each retained group, for the reports that drop groups.

        This needs only a group's text length and its report's sort metric. Both are the same with one timing as with
        none, so only rows matching `repeated_messages`, whose keys are in `bloom_filter`, need to be joined.
        """
        cost_plan = CostPlan(list(ORDER_COLUMNS.values()))
        row_costs = _with_row_costs(
            cost_plan,
            df.filter(self._is_selected("drops_groups")),
            repeated_messages,
            bloom_filter,
            hot,
        )
        required = ("executions", "text_characters")
        sort_keys = {
            MEASURES[column].total: name
            for name, column in ORDER_COLUMNS.items()
            if column in MEASURES
        }
        metrics = {
            total: when(col("order_by") == sort_keys[total], col(total))
            for total in sort_keys.keys() - required
        }
        pairs = self._keyed(row_costs, among="drops_groups").withColumns(metrics)
        groups = cost_plan.finish(
            self._group(pairs, sum_columns(*cost_plan.totals))
        ).filter("sql_len >= min_sql_text_length")
        # Without a small limit each group gets its own window partition, which avoids computing the groups twice.
        groups = groups.withColumn(
            "contest", expr(f"if({_HAS_SMALL_LIMIT}, NULL, group_hash)")
        )
        ranked = number_rows(
            groups,
            _per_report_order(),
            ["report_id", "contest"],
            max(self._largest_cut, 1),
        )
        return materialise(
            ranked.filter(f"NOT {_HAS_SMALL_LIMIT} OR row_num <= result_rows").select(
                "group_hash"
            )
        )

    @cached_property
    def _usable(self) -> list[Row]:
        return (
            self._resolved.filter("status = 'ok'")
            .drop("window_begin", "window_end")
            .collect()
        )

    def _widest_selections(self, among: str | None = None) -> list[_Selection]:
        """Return the reports' distinct selections, excluding any subsumed by another; usually few remain."""
        selections = {}
        for report in (row for row in self._usable if among is None or row[among]):
            masks = tuple(report[f"needs_{index}"] for index in range(len(self._words)))
            filters = [
                spec
                for mask, specs in zip(masks, self._words)
                for bit, spec in enumerate(specs)
                if mask >> bit & 1
            ]
            selections[
                _Selection(report.earliest, report.latest, tuple(filters), masks)
            ] = None
        return [
            selection
            for selection in selections
            if not any(map(selection.lies_within, selections))
        ]

    def _is_wanted(self, with_text: bool) -> Column:
        return _any_of(
            [selection.test(with_text) for selection in self._widest_selections()]
        )

    def _is_selected(self, among: str) -> Column:
        """Return a predicate on a row's time and bitmasks: whether a report with the flag `among` selects it."""
        return _any_of(
            [selection.test_bits() for selection in self._widest_selections(among)]
        )

    def _wanted(self, log: DataFrame, with_text: bool = True) -> DataFrame:
        """Keep the rows selected by at least one report. SQL text filters are skipped unless `with_text` is set."""
        return (prepare_for_filtering(log) if with_text else log).filter(
            self._is_wanted(with_text)
        )

    def _slimmed(self, log: DataFrame) -> DataFrame:
        """Return the selected rows with bitmasks, nulling out wide dimensions that no matching report groups by."""
        wide_cols = {
            dim.value: when(self._is_selected(f"keeps_{dim.column}"), col(dim.value))
            for dim in _WIDE_DIMENSIONS
        }
        return self._tested(self._wanted(log)).withColumns(wide_cols)

    def _bits(self, prefix: str, is_set: Callable[[str, Any], Column]) -> list[Column]:
        """Build bitmask columns with one bit per active filter value."""
        masks = []
        for index, specs in enumerate(self._words):
            bits = (
                call_function("if", is_set(*spec), lit(1 << bit), lit(0))
                for bit, spec in enumerate(specs)
            )
            # Codegen would inline a chain of ORs into the scan, making its method too long for the JVM to optimise.
            mask = aggregate(
                array(*bits), expr("0L"), lambda acc, bit: acc.bitwiseOR(bit)
            )
            # If the mask were nullable, Spark would re-evaluate every predicate in a null check before the join.
            masks.append(coalesce(mask, lit(0)).alias(f"{prefix}_{index}"))
        return masks

    def _tested(self, log: DataFrame) -> DataFrame:
        match_masks = self._bits(
            "passes", lambda name, value: FILTERS[name].test(value)
        )
        return prepare_for_filtering(log).select("*", *match_masks)

    def _pair(self, log_with_masks: DataFrame, among: str | None = None) -> DataFrame:
        pairs = self.rows_in_windows(log_with_masks, among)
        for index in range(len(self._words)):
            pairs = pairs.filter(f"needs_{index} & ~passes_{index} = 0")
        return pairs

    def _keyed(self, row_costs: DataFrame, among: str | None = None) -> DataFrame:
        """Return each row once per report that selects it, with that report's group keys."""
        display_time = slice_start(
            plus_seconds("start_time", -col("shift_s")), col("slice_s")
        )
        return (
            self._pair(row_costs, among)
            .withColumn("shown_time", display_time)
            .withColumn("time_code", time_code("shown_time", "time_fields"))
            .withColumns(
                {
                    dim.key: expr(f"if(keeps_{dim.column}, {dim.value}, NULL)")
                    for dim in DIMENSIONS
                }
            )
        )

    def _group(self, keyed: DataFrame, aggs: Sequence[Column]) -> DataFrame:
        """Aggregate each report's rows by their group keys and add the dimension labels."""
        groups = (
            keyed.groupBy(*_GROUP_KEY)
            .agg(*aggs)
            .withColumn("group_hash", xxhash64(*_GROUP_KEY))
        )
        value_cols = groups.columns[len(_GROUP_KEY) :]
        labels = (
            when(col(f"keeps_{dim.column}"), dim.kept_label())
            .otherwise(col(f"label_{dim.column}"))
            .alias(dim.column)
            for dim in DIMENSIONS
        )
        return groups.join(self._resolved, "report_id").select(
            "report_id", *labels, *value_cols, *_SETTINGS
        )


def split_into_passes(
    definitions: DataFrame, batch_size: int = DEFINITIONS_PER_PASS
) -> list[SavedReports]:
    """Validate the schema of a `report_definitions` table of any size and split it into one or more passes."""
    count = check_schema(definitions, "report_definitions").count()
    if count <= batch_size:
        return [SavedReports(definitions)]
    numbered = number_rows(definitions, ["report_id"])
    starts = range(1, count + 1, batch_size)
    return [
        SavedReports(
            numbered.filter(col("row_num").between(start, start + batch_size - 1))
        )
        for start in starts
    ]


def union_passes(
    passes: Sequence[SavedReports], query: Callable[[SavedReports], DataFrame]
) -> DataFrame:
    """Apply `query` to every pass and union the results."""
    return reduce(DataFrame.unionByName, map(query, passes))


def _resolve_definitions(
    definitions: DataFrame, filter_masks: Sequence[Column]
) -> DataFrame:
    """Resolve each definition's window (in both report and log time), filter bitmasks and grouping."""
    return with_windows(definitions).select(
        "report_id",
        "window_begin",
        "window_end",
        "status",
        "shift_s",
        *_SETTINGS,
        plus_seconds("window_begin", col("shift_s")).alias("earliest"),
        plus_seconds("window_end", col("shift_s")).alias("latest"),
        *filter_masks,
        expr(f"({_HAS_SMALL_LIMIT} OR min_sql_text_length > 0) AS drops_groups"),
        *_time_grain(),
        *(
            dim.is_kept(col("aggregate_by")).alias(f"keeps_{dim.column}")
            for dim in DIMENSIONS
        ),
        *(dim.collapsed_label(col).alias(f"label_{dim.column}") for dim in DIMENSIONS),
    )


def _time_grain() -> list[Column]:
    """Return `slice_s` (1 unless time is sliced) and `time_pattern` (null if the slice length is invalid)."""
    grain = col("time_aggregate_by")
    is_slice = grain.rlike(rf"\A{SLICE_PREFIX}0*[1-9][0-9]*\z")
    seconds = least(
        substr(grain, lit(len(SLICE_PREFIX) + 1)).try_cast("bigint"),
        lit(LONGEST_SPAN_S),
    )
    pattern = when(is_slice, GRAIN_PATTERNS["NONE"])
    for name, grain_pattern in GRAIN_PATTERNS.items():
        pattern = pattern.when(grain == name, grain_pattern)
    return [
        when(is_slice, seconds).otherwise(1).alias("slice_s"),
        pattern.when(~grain.startswith(SLICE_PREFIX), grain).alias("time_pattern"),
    ]


def _any_of(predicates: Sequence[Column]) -> Column:
    """Combine `predicates` with OR, using a balanced tree to keep the expression shallow."""
    while len(predicates) > 1:
        predicates = [reduce(or_, pair) for pair in batched(predicates, 2)]
    return predicates[0] if predicates else lit(False)


def _with_row_costs(
    cost_plan: CostPlan,
    rows: DataFrame,
    messages: DataFrame,
    bloom_filter: BloomFilter,
    hot: HotKeys,
    joined: DataFrame | None = None,
) -> DataFrame:
    """Apply `CostPlan.per_row` without shuffling the `rows` that definitely have no match in `messages`.

    `bloom_filter` contains the message keys. `joined` holds extra rows from an earlier join that are costly to split.
    """
    candidates, unmatched = bloom_filter.split(rows, MESSAGE_KEY)
    if joined is not None:
        candidates = joined.unionByName(candidates, allowMissingColumns=True)
    unmatched_costs = cost_plan.per_row(unmatched, None, hot)
    return cost_plan.per_row(candidates, messages, hot).unionByName(
        unmatched_costs, allowMissingColumns=True
    )


def _with_list_hash(rows: DataFrame, locations: DataFrame, hot: HotKeys) -> DataFrame:
    hashes = locations.selectExpr(
        EXECUTION_ID, "xxhash64(location_statistics) AS list_hash"
    )
    return lookup(rows, hashes, [EXECUTION_ID], hot=hot)


def _filter_to_shown_groups(keyed: DataFrame, output_groups: DataFrame) -> DataFrame:
    """For reports that drop groups, keep the rows of `output_groups`. The few false-positive groups stay complete."""
    # Rows of all other reports pass the filter with the sentinel hash 0.
    bloom_filter = BloomFilter.of(
        output_groups.union(output_groups.sparkSession.range(1)), [["group_hash"]]
    )
    group_hash = when(col("drops_groups"), xxhash64(*_GROUP_KEY)).otherwise(0)
    # A single-row generator makes Spark evaluate the keys once, instead of once per reference to their hash.
    return bloom_filter.sift(
        keyed.select("*", explode(array(group_hash)).alias("group_hash")),
        ["group_hash"],
    )


def _placeholder_aggregates() -> list[Column]:
    """Return aggregates for whether a group's SQL texts and location lists differ, plus a lookup key for each."""
    first_hash, second_hash = FINGERPRINT
    return [
        expr(f"min({first_hash}) != max({first_hash}) AS texts_differ"),
        expr(f"min({first_hash}) AS {first_hash}"),
        expr(f"min({second_hash}) AS {second_hash}"),
        expr("min(list_hash) != max(list_hash) AS lists_differ"),
        expr(f"max(if(list_hash IS NULL, NULL, {EXECUTION_ID})) AS {EXECUTION_ID}"),
    ]


def _replace_text_with_fingerprint(rows: DataFrame) -> DataFrame:
    """Replace each row's SQL text with its length and fingerprint."""
    placeholder_cols = {
        **fingerprint(["compared"]),
        "text_characters": length("statement_string"),
    }
    fingerprinted = rows.withColumn("compared", compared_text()).withColumns(
        placeholder_cols
    )
    return fingerprinted.drop("statement_string", "searched_text", "compared")


def _non_null_location_lists(samples: DataFrame) -> DataFrame:
    return location_lists(samples).select(EXECUTION_ID, "location_statistics").dropna()


def _short_texts(log: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    """Return the `sql_text` for each fingerprint in `bloom_filter`. Texts are filtered and shortened at scan time."""
    hashes = (value.alias(name) for name, value in fingerprint(["compared"]).items())
    # A single-row generator makes Spark hash each text once, instead of once per reference to its fingerprint.
    texts = log.select(compared_text().alias("compared")).select(
        "*", inline(array(struct(*hashes)))
    )
    return (
        with_short_text(bloom_filter.sift(texts, FINGERPRINT), "compared")
        .drop("compared")
        .distinct()
    )


def _per_report_order() -> list[Column]:
    sort_cols = {
        name: when(col("order_by") == name, col(column))
        for name, column in ORDER_COLUMNS.items()
    }
    time_col = sort_cols.pop("TIME")
    tiebreakers = (asc_nulls_last(dim.column) for dim in DIMENSIONS)
    return [time_col.desc(), coalesce(*sort_cols.values()).desc(), *tiebreakers]


def _apply_small_limits(groups: DataFrame, max_limit: int) -> DataFrame:
    """Apply the small row limits, up to `max_limit`. Each task emits only its top `max_limit` groups per report."""
    ranked = number_rows(
        groups.filter(_HAS_SMALL_LIMIT), _per_report_order(), ["report_id"], max_limit
    )
    return groups.filter(f"NOT {_HAS_SMALL_LIMIT}").unionByName(
        ranked.filter("row_num <= result_rows").drop("row_num")
    )


def _rank_and_describe(
    groups: DataFrame, max_limit: int, log: DataFrame, locations: DataFrame
) -> DataFrame:
    """Rank and limit each report's materialised groups, then resolve their `_placeholder_aggregates` to text."""
    limited = _apply_small_limits(groups, max_limit)
    within_limit = f"result_rows = {UNSET} OR row_num <= result_rows"
    ranked, texts, filtered_locations, hot = run_concurrently(
        groups.sparkSession,
        lambda: number_rows(limited, _per_report_order(), ["report_id"]).filter(
            within_limit
        ),
        lambda: materialise(_short_texts(log, BloomFilter.of(groups, [FINGERPRINT]))),
        lambda: materialise(
            BloomFilter.of(groups, [[EXECUTION_ID]]).sift(locations, [EXECUTION_ID])
        ),
        lambda: find_hot_keys(
            groups, [[EXECUTION_ID], FINGERPRINT], spread_by="row_num"
        ),
    )
    joined = lookup(
        ranked.filter(f"{EXECUTION_ID} IS NOT NULL"),
        filtered_locations,
        [EXECUTION_ID],
        hot=hot,
    )
    with_locations = joined.unionByName(
        ranked.filter(f"{EXECUTION_ID} IS NULL"), allowMissingColumns=True
    )
    max_length = f"if(sql_text_output_length = {UNSET}, {FULL_TEXT_LENGTH}, sql_text_output_length)"
    output_cols = {
        "sql_text": expr(
            f"left(if(texts_differ, '{VARIOUS}', sql_text), {max_length})"
        ),
        "location_statistics": expr(
            f"if(lists_differ, '{VARIOUS}', coalesce(location_statistics, ''))"
        ),
    }
    return lookup(with_locations, texts, FINGERPRINT, hot=hot).withColumns(output_cols)
