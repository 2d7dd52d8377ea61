"""Test role repair against brute force and check the rendered chats. All chat turns are synthetic."""

import random
import re
from itertools import product

import pytest

from querytoll.llm.chat import ChatTemplate, format_chats
from querytoll.llm.role_repair import RepairCosts
from tests.llm.samples import LONG_TEXT, collect_by_id

SHORT_TEMPLATE = ChatTemplate("<{role}>", ";", "+")
ROLES = {"u": "user", "a": "assistant", "s": "system", "t": "tool", "?": None}
VALID_ROLE_PATTERN = re.compile("s?ua((u|t)a)*")


def make_turns(spark, rows):
    return spark.createDataFrame(
        list(rows), "conv_id bigint, turn bigint, role string, text string"
    )


def make_conversations(spark, sequences):
    rows = (
        (conv_id, turn, ROLES[role], str(turn))
        for conv_id, roles in enumerate(sequences)
        for turn, role in enumerate(roles)
    )
    return make_turns(spark, rows)


def brute_force_min_cost(roles: str, costs: RepairCosts) -> int:
    """Return the minimum repair cost by exhaustive search.

    Tries every labelling, with a merge or up to two empty turns before each turn, and up to two at the end.
    """
    insertions = ["", "u", "a", "ua", "au"]
    min_costs = {"": 0}
    for role in roles:
        label_costs = {
            **dict.fromkeys("ua", costs.guess if role == "?" else costs.relabel),
            role: 0,
        }
        candidates = [
            (
                prefix + insertion + label,
                cost + label_cost + costs.insert * len(insertion),
            )
            for (prefix, cost), (label, label_cost), insertion in product(
                min_costs.items(), label_costs.items(), insertions
            )
        ]
        candidates += [
            (prefix, min_costs[prefix] + label_costs[prefix[-1]] + costs.merge)
            for prefix in min_costs
            if prefix[-1:] in label_costs
        ]
        viable = [
            (prefix, cost)
            for prefix, cost in candidates
            if any(
                VALID_ROLE_PATTERN.fullmatch(prefix + suffix) for suffix in insertions
            )
        ]
        min_costs = dict(sorted(viable, key=lambda candidate: -candidate[1]))
    completions = product(min_costs.items(), insertions)
    return min(
        cost + costs.insert * len(suffix)
        for (prefix, cost), suffix in completions
        if VALID_ROLE_PATTERN.fullmatch(prefix + suffix)
    )


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(merge=9, insert=2, relabel=3, guess=0)]
)
def test_repairs_all_short_sequences_at_minimum_cost(spark, costs):
    sequences = [
        "".join(roles) for size in range(1, 5) for roles in product(ROLES, repeat=size)
    ]
    chats = format_chats(make_conversations(spark, sequences), SHORT_TEMPLATE, costs)
    repaired = collect_by_id(chats, "roles", "repair_cost", "text", key="conv_id")
    for input_roles, (roles, cost, text) in zip(sequences, repaired, strict=True):
        assert VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role in roles))
        assert cost == brute_force_min_cost(input_roles, costs)
        assert re.findall(r"<(\w+)>", text) == roles
        assert "".join(re.findall(r"\d", text)) == "0123"[: len(input_roles)]


def test_renders_each_repair_type(spark):
    expected = {
        "suata": ("<system>0;<user>1;<assistant>2;<tool>3;<assistant>4;", 0, 0, 0),
        "uua": ("<user>0+1;<assistant>2;", 1, 0, 0),
        "uuua": ("<user>0;<assistant>1;<user>2;<assistant>3;", 0, 1, 0),
        "aua": ("<user>;<assistant>0;<user>1;<assistant>2;", 0, 0, 1),
        "uau": ("<user>0;<assistant>1;<user>2;<assistant>;", 0, 0, 1),
    }
    chats = format_chats(make_conversations(spark, expected), SHORT_TEMPLATE)
    assert collect_by_id(
        chats, "text", "n_merged", "n_relabelled", "n_inserted", key="conv_id"
    ) == list(expected.values())


def test_handles_null_duplicate_and_tied_turns_deterministically(spark):
    rows = [
        (1, None, "gpt", "unnumbered"),
        (1, 7, " Human ", None),
        (1, 0, "assistant", "tie"),
        (1, 0, "user", "twice"),
        (1, 0, "user", "twice"),
        (None, 0, "narrator", LONG_TEXT),
    ]
    turns = make_turns(spark, rows).selectExpr(
        "*", "1 AS part", "2 AS turns", "3 AS count", "4 AS row_num"
    )
    assert collect_by_id(
        format_chats(turns, SHORT_TEMPLATE), "conv_id", "text", key="conv_id"
    ) == [
        (1, "<user>twice;<assistant>tie;<user>;<assistant>unnumbered;"),
        (None, f"<user>{LONG_TEXT};<assistant>;"),
    ]
    assert format_chats(make_turns(spark, [])).collect() == []


def test_splitting_long_conversations_preserves_repair_cost(wide_spark):
    rng = random.Random(3)
    sequences = ["".join(rng.choices("uuuaaast?", k=size)) for size in (70, 17, 5, 4)]
    turns = make_conversations(wide_spark, sequences).replace(1, None, "conv_id")
    unsplit_by_id = {
        row.conv_id: row for row in format_chats(turns, SHORT_TEMPLATE).collect()
    }
    parts = format_chats(turns, SHORT_TEMPLATE, part_turns=4).orderBy("part").collect()
    assert max(part.n_turns for part in parts) == 4
    for conv_id, expected in unsplit_by_id.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        text = "".join(part.text for part in conv_parts)
        assert sum(part.repair_cost for part in conv_parts) == expected.repair_cost
        assert re.fullmatch(r"(<\w+>[\d+]*;)+", text)
        assert VALID_ROLE_PATTERN.fullmatch("".join(re.findall(r"<(\w)", text)))
        assert re.findall(r"\d+", text) == re.findall(r"\d+", expected.text)
