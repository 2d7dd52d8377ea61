"""Aggregate client network timings and join them to log rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from querytoll.operators.joins import HotKeys, lookup
from querytoll.operators.sizing import with_accurate_size

# Join key that identifies a client message, using the log's column names.
MESSAGE_KEY = ("host", "port", "connection_id", "network_message_id")


def rename_to_log_keys(network_df: DataFrame) -> DataFrame:
    """Rename the network feed's join key columns to match the log."""
    return network_df.withColumnRenamed("message_id", "network_message_id")


def message_totals(network_df: DataFrame, server_us_type: str = "double") -> DataFrame:
    """Return the timing count (`timings`) and sum (`server_us`) per message. Pre-aggregated input is returned as is."""
    if "timings" in network_df.columns and "message_id" not in network_df.columns:
        return network_df
    server_us = expr(f"sum(CAST(server_duration AS {server_us_type})) AS server_us")
    return (
        rename_to_log_keys(network_df)
        .groupBy(*MESSAGE_KEY)
        .agg(expr("count(*) AS timings"), server_us)
    )


def with_network_timings(
    df: DataFrame,
    network_df: DataFrame | None,
    hot_keys: HotKeys,
    server_us_type: str | None,
) -> DataFrame:
    """Add the row weight `executions` and, if `server_us_type` is set, the total `server_us` as that type.

    A row's weight is the number of timings for its message, or 1 if there are none. Timings are pre-aggregated
    by message to avoid a many-to-many join explosion when a message is frequent on both sides.
    If `network_df` is None, the join is skipped and all rows are treated as having no timings.
    """
    if network_df is None:
        null_columns = (
            {"server_us": lit(None).cast(server_us_type)} if server_us_type else {}
        )
        return df.withColumns({**null_columns, "executions": expr("1L")})
    if server_us_type:
        messages_df = message_totals(network_df, server_us_type)
    else:
        # Zero or one timing both give a weight of 1, so only the few messages with more need a lookup.
        messages_df = with_accurate_size(
            message_totals(network_df).drop("server_us").filter("timings > 1")
        )
    return lookup(df, messages_df, MESSAGE_KEY, hot=hot_keys).withColumn(
        "executions", expr("coalesce(timings, 1)")
    )
