"""Table lineage inferred from logged load statements, with the end-to-end load cost of each table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from querytoll.analysis.texts import cost_per_text
from querytoll.catalog import query
from querytoll.functions.counters import sum_columns
from querytoll.functions.sql_text import table_names, written_table
from querytoll.operators.graphs import shortest_paths
from querytoll.operators.joins import salted_lookup
from querytoll.operators.lineage import materialise
from querytoll.sources.tables import read_log


def trace_lineage(log: DataFrame) -> DataFrame:
    """Return the load time and upstream lineage statistics of each INSERT or UPDATE target table.

    Every other table in the statement counts as a source of the target, and cycles are allowed. `origin_tables`
    counts upstream tables with no sources of their own, `depth` is the maximum shortest-path length from an upstream
    table, and `total_load_ms` adds the load time of every upstream table once.
    """
    table_exprs = {
        "table_name": written_table("statement_string"),
        "sources": table_names("statement_string"),
    }
    texts = cost_per_text(log.filter("operation IN ('INSERT', 'UPDATE')")).withColumns(
        table_exprs
    )
    loads = materialise(texts.drop("statement_string")).filter("table_name IS NOT NULL")
    edges = loads.selectExpr("explode(sources) AS source", "table_name AS target")
    has_upstream = expr("max(size(sources) > 1) AS is_fed")
    targets = loads.groupBy("table_name").agg(
        *sum_columns("executions", "elapsed_us"), has_upstream
    )

    source_stats = targets.withColumnRenamed("table_name", "source")
    paths = salted_lookup(shortest_paths(edges), source_stats, ["source"], "target")
    upstream = paths.groupBy(col("target").alias("table_name")).agg(
        expr("count_if(links = 1) AS direct_sources"),
        expr("count(*) AS upstream_tables"),
        expr("count_if(is_fed IS NOT TRUE) AS origin_tables"),
        expr("max(links) AS depth"),
        expr("sum(elapsed_us) AS upstream_us"),
    )
    return (
        targets.join(upstream, "table_name", "left")
        .fillna(0)
        .selectExpr(
            "table_name",
            "executions",
            "elapsed_us / 1000 AS load_ms",
            "direct_sources",
            "upstream_tables",
            "origin_tables",
            "depth",
            "(elapsed_us + upstream_us) / 1000 AS total_load_ms",
        )
    )


@query
def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each target table's direct and transitive sources and its total load cost."""
    return trace_lineage(read_log(spark, data_dir))
