"""Convert chat logs to training text by applying a minimum-cost role repair and then a chat template.

Only roles are sent to Python workers. Message text stays in the JVM, where the template is rendered.
"""

import math
from collections.abc import Callable
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    create_map,
    element_at,
    expr,
    flatten,
    isnull,
    lit,
    lower,
    sort_array,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from querytoll.llm import role_repair
from querytoll.llm.columns import sanitize_text
from querytoll.llm.role_repair import ROLE_NAMES, START, STATES, UNKNOWN, RepairCosts
from querytoll.operators.joins import null_safe_join
from querytoll.operators.lineage import materialise
from querytoll.operators.ordering import number_rows
from querytoll.operators.sizing import broadcast_if_small

_PART_KEY = ["conv_id", "part"]
_ToMatrices = Callable[[tuple], np.ndarray]


class ChatTemplate(NamedTuple):
    """A turn's prefix (with a `{role}` placeholder) and suffix, and the separator between merged turns."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"

    def opens(self, role: int) -> str:
        """Return the turn prefix for `role`."""
        return self.opening.replace("{role}", STATES[role])

    def after_turn(self, state: int, empty_roles: tuple[int, ...]) -> str:
        """Return the suffix of the turn that led to `state`, followed by an empty turn for each of `empty_roles`."""
        suffix = "" if state == START else self.closing
        return suffix + "".join(self.opens(role) + self.closing for role in empty_roles)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_turns: int = 512,
) -> DataFrame:
    """Repair and render the conversations in `turns` (`conv_id`, `turn`, `role`, `text`) without dropping any text.

    For each `conv_id`, returns the rendered `text`, the repaired `roles`, the original `n_turns`, `n_merged`,
    `n_relabelled`, `n_inserted` and `repair_cost`. Conversations longer than `part_turns` turns are split into multiple
    rows, to be read in ascending `part` order. Their repair is still globally optimal, and no task holds the whole
    conversation.

    Turns are deduplicated and sorted by turn number (nulls last), role and text. Null text is treated as empty, null or
    unrecognised roles are inferred, and turns with a null `conv_id` form one conversation. Other columns are ignored.
    """
    if part_turns < 2:
        raise ValueError("a part must hold two turns or more")
    turn = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        _role_code().alias("role"),
        sanitize_text().alias("text"),
    )
    turns = turns.select("conv_id", turn.alias("turn"))
    matrices = role_repair.turn_matrices(costs)

    def roles_to_matrices(roles: tuple) -> np.ndarray:
        return matrices[list(roles)]

    long_convs = materialise(
        turns.groupBy("conv_id").count().filter(col("count") > part_turns)
    )
    max_turns = long_convs.agg(F.max("count")).first()[0]
    long_convs = broadcast_if_small(long_convs.select("conv_id"))
    short_turns = (
        null_safe_join(turns, long_convs, ["conv_id"], "left_anti")
        if max_turns
        else turns
    )
    parts = _as_whole_conversations(
        _collect_turns(short_turns.withColumn("part", lit(0).cast("bigint")))
    )
    if max_turns:
        numbered = number_rows(
            null_safe_join(turns, long_convs, ["conv_id"], "left_semi").distinct(),
            ["turn"],
            ["conv_id"],
        )
        long_parts = materialise(
            _collect_turns(
                numbered.withColumn("part", expr(f"(row_num - 1) div {part_turns}"))
            )
        )
        transfers = long_parts.select(
            *_PART_KEY,
            _chain_matrices(col("turns.role"), roles_to_matrices).alias("transfer"),
        )
        boundary_states = _solve_boundary_states(
            transfers, math.ceil(max_turns / part_turns), part_turns, costs
        )
        parts = parts.unionByName(
            null_safe_join(long_parts, boundary_states, _PART_KEY)
        )
    solved_parts = parts.withColumn(
        "path", _cheapest_path(col("turns.role"), roles_to_matrices, costs)
    )
    return _render(solved_parts, template, costs)


def _role_code() -> Column:
    codes = create_map(
        *(
            lit(value)
            for code, names in ROLE_NAMES.items()
            for n in names
            for value in (n, code)
        )
    )
    return coalesce(try_element_at(codes, lower(trim("role"))), lit(UNKNOWN))


def _collect_turns(turns: DataFrame) -> DataFrame:
    return turns.groupBy(*_PART_KEY).agg(sort_array(collect_set("turn")).alias("turns"))


def _as_whole_conversations(parts: DataFrame) -> DataFrame:
    return parts.withColumns(
        {"first": lit(START), "last": lit(None).cast("int"), "is_final": lit(True)}
    )


def _to_transfer_matrices(values: tuple) -> np.ndarray:
    return np.reshape(values, (-1, len(STATES), len(STATES)))


def _chain_matrices(values: Column, to_matrices: _ToMatrices) -> Column:
    def multiply(sequences: pa.Array) -> pa.Array:
        transfers = [
            role_repair.min_plus_product(to_matrices(seq)).ravel()
            for seq in sequences.to_pylist()
        ]
        return pa.array(transfers, pa.list_(pa.float64()))

    return arrow_udf(multiply, "array<double>")(values)


def _cheapest_path(
    values: Column, to_matrices: _ToMatrices, costs: RepairCosts
) -> Column:
    def solve(
        sequences: pa.Array, first_states: pa.Array, last_states: pa.Array
    ) -> pa.Array:
        find_path = cache(
            lambda seq, first, last: role_repair.cheapest_path(
                to_matrices(seq), first, last, costs
            )
        )
        paths = map(
            find_path,
            map(tuple, sequences.to_pylist()),
            first_states.to_pylist(),
            last_states.to_pylist(),
        )
        return pa.array(paths, pa.list_(pa.int32()))

    return arrow_udf(solve, "array<int>").asNondeterministic()(values, "first", "last")


def _solve_boundary_states(
    parts: DataFrame, max_parts: int, fan_in: int, costs: RepairCosts
) -> DataFrame:
    """Use the `transfer` matrices to find each part's `first` and `last` state on the overall minimum-cost path.

    Parts are solved in groups of `fan_in`. If a conversation has more, first recurse with each group as a single part.
    """
    members = sort_array(collect_list("member")).alias("members")
    grouped = parts.selectExpr(
        "conv_id", f"part div {fan_in} AS part", "struct(part, transfer) AS member"
    )
    groups = grouped.groupBy(*_PART_KEY).agg(members)
    transfers = flatten("members.transfer")
    if max_parts <= fan_in:
        groups = _as_whole_conversations(groups)
    else:
        groups = materialise(groups)
        parents = groups.select(
            *_PART_KEY,
            _chain_matrices(transfers, _to_transfer_matrices).alias("transfer"),
        )
        groups = null_safe_join(
            groups,
            _solve_boundary_states(
                parents, math.ceil(max_parts / fan_in), fan_in, costs
            ),
            _PART_KEY,
        )
    return (
        groups.withColumn(
            "path", _cheapest_path(transfers, _to_transfer_matrices, costs)
        )
        .selectExpr(
            "conv_id", "path", "is_final", "posexplode(members.part) AS (place, part)"
        )
        .selectExpr(
            *_PART_KEY,
            "path[place] AS first",
            "path[place + 1] AS last",
            "is_final AND place + 2 = size(path) AS is_final",
        )
    )


def _template_fragment(
    text: str, roles: tuple[int, ...], n_merged: int, n_inserted: int
) -> Column:
    """Build a struct of the template text between two messages, the roles of the turns it opens and repair counts."""
    role_names = lit([STATES[role] for role in roles]).cast("array<string>")
    fields = {
        "text": lit(text),
        "roles": role_names,
        "n_merged": lit(n_merged),
        "n_inserted": lit(n_inserted),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _render(
    solved_parts: DataFrame, template: ChatTemplate, costs: RepairCosts
) -> DataFrame:
    """Prefix each turn with the template fragment for its state transition, and close the conversation's last turn."""

    def transition_fragment(from_state: int, to_state: int) -> Column:
        is_merged, inserted_roles, _ = role_repair.step(from_state, to_state, costs)
        if is_merged:
            return _template_fragment(template.joiner, (), 1, 0)
        text = template.after_turn(from_state, inserted_roles) + template.opens(
            to_state
        )
        return _template_fragment(
            text, (*inserted_roles, to_state), 0, len(inserted_roles)
        )

    def closing_fragment(state: int) -> Column:
        inserted_roles = role_repair.closing_roles(state)
        return _template_fragment(
            template.after_turn(state, inserted_roles),
            inserted_roles,
            0,
            len(inserted_roles),
        )

    def array_sum_sql(values: str) -> str:
        return f"aggregate({values}, 0L, (total, value) -> total + value)"

    states, path = range(len(STATES)), col("path")
    fragments = array(*(transition_fragment(*pair) for pair in product(states, states)))
    prefixes = transform(
        "turns", lambda _, i: fragments[path[i] * len(STATES) + path[i + 1]]
    )
    suffix = when(
        col("is_final"), array(*map(closing_fragment, states))[element_at(path, -1)]
    )
    columns = {
        "pieces": concat(prefixes, array_compact(array(suffix))),
        "relabelled": F.filter("turns.role", lambda role, i: role != path[i + 1]),
    }
    label_costs = f"transform(relabelled, role -> if(role = {UNKNOWN}, {costs.guess}, {costs.relabel}))"
    return solved_parts.withColumns(columns).selectExpr(
        *_PART_KEY,
        "bigint(size(turns)) AS n_turns",
        f"{array_sum_sql('pieces.n_merged')} AS n_merged",
        "bigint(size(relabelled)) AS n_relabelled",
        f"{array_sum_sql('pieces.n_inserted')} AS n_inserted",
        f"n_merged * {costs.merge} + n_inserted * {costs.insert} + {array_sum_sql(label_costs)} AS repair_cost",
        "flatten(pieces.roles) AS roles",
        "concat_ws('', zip_with(pieces.text, turns.text, (piece, text) -> concat_ws('', piece, text))) AS text",
    )
