"""Index recommendations based on the filter and join columns of expensive statements.

The log has no execution plans, so this parses the SQL text with regexes and checks the matches against the data
dictionary of columns and indexes. The result is advisory: there is no guarantee that a new index will be used.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    concat_ws,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    transform,
    translate,
)

from querytoll.analysis.texts import cost_per_text
from querytoll.catalog import query
from querytoll.functions.counters import elapsed_ms, sum_columns
from querytoll.functions.fingerprints import FINGERPRINT, fingerprint
from querytoll.functions.sql_text import (
    ascii_upper,
    strip_literals_and_comments,
    normalize_whitespace,
)
from querytoll.operators.joins import salted_lookup
from querytoll.operators.lineage import materialise
from querytoll.operators.ordering import number_rows
from querytoll.sources.tables import read_log, read_optional_table

PREDICATE_TYPES = ("equality", "range", "join")
_COLUMN_KEY = ["table_name", "column_name"]

_CLAUSE_KEYWORDS = "SELECT|FROM|JOIN|ON|WHERE|GROUP|HAVING|ORDER|LIMIT|UNION|EXCEPT|INTERSECT|SET|FOR|WITH|WHEN"
_JOIN_KEYWORDS = "INNER|LEFT|RIGHT|FULL|CROSS|USING"
_EXPRESSION_KEYWORDS = (
    r"AND|OR|NOT|NULL|TRUE|FALSE|CASE|END|ANY|ALL|SOME|DATE|TIMESTAMP|CURRENT_\w+"
)
_IDENTIFIER = (
    rf"(?!(?:{_CLAUSE_KEYWORDS}|{_JOIN_KEYWORDS}|{_EXPRESSION_KEYWORDS})\b)[A-Z_]\w*+"
)
_QUALIFIED_NAME = rf"{_IDENTIFIER}(?:\.\w++)*+"

# Replaces a subquery in its enclosing query block.
_SUBQUERY_PLACEHOLDER = "(?)"
_SOURCE = rf"(?:{_QUALIFIED_NAME}|{re.escape(_SUBQUERY_PLACEHOLDER)})(?: (?:AS )?{_IDENTIFIER})?+"
_SOURCES = rf"(?<!FOR )\b(?:FROM|JOIN|UPDATE)\b ?({_SOURCE}(?: ?, ?{_SOURCE})*+)"
_CONDITION = rf"\b(?:WHERE|ON)\b(.*?)(?=\b(?:{_CLAUSE_KEYWORDS})\b|\z)"
_QUERY_START = r" ?(?:SELECT|WITH)\b"
_CTE_NAME = (
    rf"(?:\bWITH (?:RECURSIVE )?|, ?)(\w++)(?: ?\([^()]*+\))? ?AS ?\({_QUERY_START}"
)
# Matches text with no parentheses other than simple pairs such as value lists, or else a single parenthesis.
_TOKEN = rf"(?:[^()]++|\((?!{_QUERY_START})[^()]*+\))++|\((?:{_QUERY_START})?|\)"

# Single pass over the tokens with a stack of `open` query blocks, each tracking its parenthesis depth in `brackets`.
_QUERY_BLOCKS_SQL = rf"""aggregate(
    regexp_extract_all(code, r'{_TOKEN}', 0),
    struct(array(struct('' AS text, 0 AS brackets)) AS open, CAST(array() AS ARRAY<STRING>) AS closed),
    (state, token) -> CASE
        WHEN token RLIKE r'^\({_QUERY_START}'
            THEN struct(
                array_prepend(state.open, struct(substr(token, 2) AS text, 0 AS brackets)) AS open,
                state.closed)
        WHEN token = ')' AND state.open[0].brackets = 0 AND size(state.open) > 1
            THEN struct(
                array_prepend(
                    slice(state.open, 3, size(state.open)),
                    struct(state.open[1].text || '{_SUBQUERY_PLACEHOLDER}' AS text, state.open[1].brackets)) AS open,
                array_append(state.closed, state.open[0].text) AS closed)
        ELSE struct(
            array_prepend(
                slice(state.open, 2, size(state.open)),
                struct(state.open[0].text || token AS text,
                       state.open[0].brackets + int(token = '(') - int(token = ')') AS brackets)) AS open,
            state.closed)
        END,
    state -> concat(state.closed, state.open.text))"""

# An index only helps sargable predicates: the column must not be inside a function or arithmetic, or be negated.
_LEFT_OPERAND = rf"(?:\A|\bAND|\bOR)[ (]++({_QUALIFIED_NAME})"
_RIGHT_OPERAND = rf"({_QUALIFIED_NAME})(?! ?[-+*/|(])"
_PREDICATE_PATTERNS = (
    ("equality", rf"{_LEFT_OPERAND}(?: ?=(?! ?{_RIGHT_OPERAND})| IN\b| IS NULL\b)", 1),
    ("range", rf"{_LEFT_OPERAND}(?: ?(?:<(?!>)|>)| BETWEEN\b| LIKE\b)", 1),
    ("join", rf"{_LEFT_OPERAND} ?= ?{_RIGHT_OPERAND}", 1),
    ("join", rf"{_LEFT_OPERAND} ?= ?{_RIGHT_OPERAND}", 2),
)

# A qualified column can resolve to the source with that alias or name; an unqualified column, to any source.
_CANDIDATE_TABLES_SQL = """array_distinct(transform(
    filter(sources, source -> qualifier IN ('', element_at(source, -1), substring_index(source[0], '.', -1))),
    source -> source[0]))"""


def _extract_all(column: str, pattern: str, group: int = 1) -> Column:
    return regexp_extract_all(column, lit(pattern), group)


def _split_query_blocks(texts: DataFrame) -> DataFrame:
    """Return one row per query `block`: the outer statement, subqueries at any depth and set operation branches.

    Each block has its own sources. `no_tables` lists the source names that refer to CTEs or subqueries.
    """
    blocks = split(
        concat_ws(" UNION ", expr(_QUERY_BLOCKS_SQL)), r"\b(?:UNION|EXCEPT|INTERSECT)\b"
    )
    return (
        texts.withColumn(
            "code",
            normalize_whitespace(strip_literals_and_comments("statement_string")),
        )
        .withColumn(
            "no_tables",
            array_append(_extract_all("code", _CTE_NAME), _SUBQUERY_PLACEHOLDER),
        )
        .withColumn("block", explode(blocks))
        .drop("statement_string", "code")
    )


def _normalize_identifiers(df: DataFrame) -> DataFrame:
    """Return a data dictionary table's distinct `table_name` and `column_name` pairs, uppercased and unquoted."""
    normalized_columns = (
        ascii_upper(translate(name, '"', "")).alias(name) for name in _COLUMN_KEY
    )
    return df.select(*normalized_columns).distinct()


def extract_predicate_columns(texts: DataFrame, table_columns: DataFrame) -> DataFrame:
    """Explode `statement_string` into one row per `table_name`, `column_name` and `use` in its predicates.

    An ambiguous column is resolved against `table_columns`, and is dropped unless exactly one candidate table
    contains it.
    """
    sources = split(array_join(_extract_all("block", _SOURCES), ","), " ?, ?")
    predicate_matches = (
        struct(
            lit(predicate_type).alias("use"),
            array_distinct(_extract_all("condition", pattern, group)).alias("names"),
        )
        for predicate_type, pattern, group in _PREDICATE_PATTERNS
    )
    passthrough_columns = texts.drop("statement_string").columns
    column_refs = materialise(
        _split_query_blocks(texts)
        .withColumn("sources", transform(sources, lambda source: split(source, " ")))
        .withColumn("condition", explode(_extract_all("block", _CONDITION)))
        .select("*", inline(array(*predicate_matches)))
        .withColumn("name", explode("names"))
        .withColumn("qualifier", regexp_extract("name", r"(.*)\.", 1))
        .withColumns(
            {
                "owners": expr(_CANDIDATE_TABLES_SQL),
                "column_name": substring_index("name", ".", -1),
            }
        )
        .withColumn("table_name", explode(array_except("owners", "no_tables")))
        .filter("table_name != ''")
        .select(*passthrough_columns, *_COLUMN_KEY, "use", "owners")
    )
    resolved_refs = (
        salted_lookup(
            column_refs.filter("size(owners) > 1"),
            _normalize_identifiers(table_columns),
            _COLUMN_KEY,
            passthrough_columns[-1],
            "inner",
        )
        .groupBy(*passthrough_columns, "column_name", "use", "owners")
        .agg(
            expr(
                "if(min(table_name) = max(table_name), min(table_name), NULL) AS table_name"
            )
        )
        .filter("table_name IS NOT NULL")
    )
    return (
        column_refs.filter("size(owners) = 1").unionByName(resolved_refs).drop("owners")
    )


def rank_index_candidates(
    log: DataFrame, table_columns: DataFrame, table_indexes: DataFrame
) -> DataFrame:
    """Rank columns by the elapsed time of the executions that filter or join on them, unindexed columns first.

    An execution counts once per predicate column. `equality_ms`, `range_ms` and `join_ms` give the time by predicate
    type; equality columns should come first in an index. A column is `indexed` if it is an index's leading column.
    """
    texts = cost_per_text(log).withColumns(fingerprint(["statement_string"]))
    leading_columns = _normalize_identifiers(
        table_indexes.withColumn("column_name", get("column_names", 0))
    )
    candidates = (
        extract_predicate_columns(texts, table_columns)
        .groupBy(
            *_COLUMN_KEY, *FINGERPRINT, "statement_hash", "executions", "elapsed_us"
        )
        .agg(
            *(
                expr(f"any(use = '{predicate_type}') AS in_{predicate_type}")
                for predicate_type in PREDICATE_TYPES
            )
        )
        .groupBy(*_COLUMN_KEY)
        .agg(
            expr("count(DISTINCT statement_hash) AS statements"),
            *sum_columns("executions"),
            elapsed_ms("elapsed_us"),
            *(
                elapsed_ms(f"if(in_{predicate_type}, elapsed_us, 0)").alias(
                    f"{predicate_type}_ms"
                )
                for predicate_type in PREDICATE_TYPES
            ),
        )
        .join(leading_columns.withColumn("indexed", lit(True)), _COLUMN_KEY, "left")
        .fillna(False)
    )
    return number_rows(candidates, ["indexed", desc("elapsed_ms"), *_COLUMN_KEY])


@query
def index_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend columns to index, starting with the filter and join columns of the most expensive statements."""
    metadata_tables = (
        read_optional_table(spark, data_dir, table)
        for table in ("table_columns", "table_indexes")
    )
    return rank_index_candidates(read_log(spark, data_dir), *metadata_tables)
