"""Cost analysis based on SQL text. Statements are parsed in full, but deduplicated first so each is parsed once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from querytoll.catalog import query
from querytoll.functions.counters import elapsed_ms, elapsed_us, executions, sum_columns
from querytoll.functions.operations import is_total
from querytoll.functions.sql_text import literal_family, table_names
from querytoll.operators.graphs import connected_components
from querytoll.operators.joins import salted_lookup
from querytoll.operators.lineage import materialise
from querytoll.sources.tables import read_log


def cost_per_text(log: DataFrame) -> DataFrame:
    """Return `executions` and `elapsed_us` for each distinct statement text and hash."""
    return (
        log.filter(is_total())
        .filter("statement_string IS NOT NULL")
        .groupBy("statement_string", "statement_hash")
        .agg(executions(), elapsed_us())
    )


def cost_per_family(log: DataFrame) -> DataFrame:
    """Aggregate executions by normalized SQL text, with literals replaced by placeholders."""
    return (
        cost_per_text(log)
        .groupBy(literal_family("statement_string").alias("family_text"))
        .agg(
            expr("count(DISTINCT statement_hash) AS hashes"),
            *sum_columns("executions"),
            elapsed_ms("elapsed_us"),
        )
    )


@query
def literal_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group statements that differ only in inlined literals, whose cost is otherwise spread across many hashes."""
    return cost_per_family(read_log(spark, data_dir))


def cost_per_table(log: DataFrame) -> DataFrame:
    """Attribute the full cost of each execution to every table it references."""
    return (
        cost_per_text(log)
        .withColumn("table_name", explode(table_names("statement_string")))
        .groupBy("table_name")
        .agg(
            *sum_columns("executions"),
            elapsed_ms("elapsed_us"),
            expr("count(DISTINCT statement_hash) AS statements"),
        )
    )


@query
def table_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost of the statements that reference each database table."""
    return cost_per_table(read_log(spark, data_dir))


def group_tables(log: DataFrame) -> DataFrame:
    """Find connected components of tables that share a statement, labelling each with its minimum table name.

    An edge from each table in a statement to the first one gives the same components as all pairwise edges.
    """
    texts_df = log.select("statement_string").distinct()
    table_refs_df = materialise(
        texts_df.select(table_names("statement_string").alias("names"))
    )
    components_df = materialise(
        connected_components(
            table_refs_df.selectExpr("get(names, 0) AS a", "explode(names) AS b")
        )
    )
    sizes_df = components_df.groupBy("root").count()
    joined_df = salted_lookup(components_df, sizes_df, ["root"], "node")
    return joined_df.selectExpr(
        "node AS table_name", "root AS group_name", "count AS group_size"
    )


@query
def table_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of tables that are queried together, as candidates for co-location on one host."""
    return group_tables(read_log(spark, data_dir))
