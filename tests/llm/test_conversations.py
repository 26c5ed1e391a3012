"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import random
import re
from functools import cache
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from fitloom.llm.conversations import (
    EditCosts,
    edits,
    prefixes,
    repair_conversations,
    repaired_turns,
    report_repairs,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, get_executed_plan
from tests.support import assert_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
# The default costs never insert a turn or keep a truncated one, so the other settings favour both and produce many ties.
COSTS = [
    EditCosts(),
    EditCosts(1, 1, 1, 0),
    EditCosts(3, 4, 1, 1),
    EditCosts(0, 0, 1, 0),
    EditCosts(9, 9, 2, 1),
]


def brute_force_edit_script(turns, costs):
    """Return the optimal script's (cost, audit, messages) for (role, text, fault) turns, solved from last to first."""

    @cache
    def search(index, role_state, n_inserted):
        candidates = (
            [(0, "", ())] if index == len(turns) and role_state in ("", "ua") else []
        )

        def try_edit(cost, op, *message):
            role_sequence = role_state + "".join(role[:1] or "?" for role, _ in message)
            if re.fullmatch("s?(ua)*u?", role_sequence):
                next_state = (
                    role_sequence[-2:]
                    if role_sequence.endswith("a")
                    else role_sequence[-1:]
                )
                if rest := search(
                    index + (op != "I"), next_state, (n_inserted + 1) * (op == "I")
                ):
                    candidates.append((cost + rest[0], op + rest[1], message + rest[2]))

        for role in ("user", "assistant") if n_inserted < 3 else ():
            try_edit(costs.insert, "I", (role, ""))
        for role, text, fault in turns[index : index + 1]:
            try_edit(costs.delete, "D")
            if fault in (None, "truncated"):
                try_edit(penalty := costs.truncated * bool(fault), "K", (role, text))
                for new_role in ("user", "assistant"):
                    try_edit(penalty + costs.rerole, "R", (new_role, text))
        return min(candidates, default=None)

    for index in reversed(range(len(turns))):
        search(index, "s", 0)
        search(index, "", 0)
    return search(0, "", 0)


def expected_report(conv_id, rows, costs=EditCosts()):
    """Compute the expected repair report for one conversation from its (turn, role, text) rows."""
    sorted_rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turns = []
    for *_, role, text in sorted_rows:
        stripped = text.rstrip(" \t\n\x0b\x0c\r")
        seen = (role, text) in [turn[:2] for turn in turns]
        faults = {
            "blank": not stripped,
            "duplicate": seen,
            "truncated": not stripped.endswith((".", "!", "?")),
            None: True,
        }
        turns.append(
            (role, text, next(name for name, applies in faults.items() if applies))
        )
    turn_numbers = {row[0] for row in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = (
        sum(turn[2] == fault for turn in turns)
        for fault in ("blank", "duplicate", "truncated")
    )
    invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, messages = brute_force_edit_script(turns, costs)
    digest = hashlib.sha256("\n".join(map(":".join, messages)).encode()).hexdigest()
    return (
        conv_id,
        gaps if gaps < 2**63 else None,
        *fault_counts,
        invalid_transitions,
        cost,
        audit,
        digest,
    )


def conversations():
    rng = random.Random(0)

    def make_turn(number):
        role = rng.choice(
            ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
        )
        texts = [
            f"Turn {rng.random()}{end}" for end in (".", "!", "? \n", ".\xa0", "")
        ] * 3 + ["Again."] * 4
        return (
            rng.choice([number] * 6 + [number + 2, None]),
            role,
            rng.choice(texts + EDGE_CASE_TEXTS),
        )

    turns_by_id = {
        i: [make_turn(number) for number in range(size)]
        for i, size in enumerate([*range(1, 12)] * 5 + [150])
    }
    return turns_by_id | {
        None: [make_turn(number) for number in range(40)],
        -1: [(None, "user", "Same.")] * 60,
        -2: [(0, "user", "word " * 500_000 + "?"), (1, "assistant", "Yes.")],
        -3: [(-(2**63), "user", "First."), (2**63 - 1, "assistant", "Last.")],
    }


def make_conversations_df(spark, turns_by_id):
    rows = [(conv_id, *row) for conv_id, turns in turns_by_id.items() for row in turns]
    return documents(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["segment", "weight", "cost"], F.lit("extra"))
    )


@pytest.mark.parametrize("modulus", [prefixes.HASH_MODULUS, 3, 1])
def test_prefixes_compare_lexicographically_despite_hash_collisions(
    monkeypatch, modulus
):
    monkeypatch.setattr(prefixes, "HASH_MODULUS", modulus)
    rng = random.Random(0)
    nodes = [prefixes.Prefix(), prefixes.Prefix()]
    for _ in range(150):
        nodes.append(
            rng.choice(nodes[-8:]).extended(
                rng.choices([1, 1, 1, 2], k=rng.randrange(6))
            )
        )
    assert all((a < b) == (a.letters() < b.letters()) for a, b in product(nodes, nodes))


def test_candidate_scripts_share_prefix_nodes():
    paths = prefixes.find_min_cost_paths(
        0, [[prefixes.Transition(0, target, 0, [target]) for target in (0, 1)]] * 20_000
    )
    first, second = (path.script for path in paths.values())
    assert first.ancestors[0] is second.ancestors[0] and len(first.ancestors) == 15


@pytest.mark.parametrize("costs", COSTS)
def test_short_outlines_get_optimal_script_with_and_without_segmentation(costs):
    editor = edits.OutlineEditor(costs)
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "other", "-": "user"}
    for outline in (
        "".join(symbols)
        for size in range(5)
        for symbols in product("suaoU-", repeat=size)
    ):
        turns = [
            (roles[s.lower()], str(i), {"-": "blank", "U": "truncated"}.get(s))
            for i, s in enumerate(outline)
        ]
        cost, audit, output_turns = editor.repair(outline + edits.END)
        messages = tuple(
            (role, "") if i is None else (role or turns[i][0], str(i))
            for i, role in output_turns
        )
        assert (cost, audit, messages) == brute_force_edit_script(turns, costs)
        if len(outline) == 4:
            segments = [outline[0], outline[1:3], outline[3] + edits.END]
            route = edits.best_route(list(map(editor.crossings, segments)))
            assert (
                "".join(
                    editor.repair(segment, *states).audit
                    for segment, states in zip(segments, route)
                )
                == audit
            )


def test_repair_matches_hand_computed_example(spark):
    lines = [
        "system Be brief.",
        "user Hi!",
        "user Hi!",
        "user Hello.",
        "user Why",
        "assistant  ",
    ]
    rows = [
        (turn, *line.split(" ", 1)) for turn, line in zip([0, 1, 1, 2, 5, 6], lines)
    ]
    repaired_df = repair_conversations(make_conversations_df(spark, {7: rows}))
    messages = [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (2, "assistant", "Hello."),
    ]
    assert_rows(repaired_df, [(7, 0, 2, 1, 1, 1, 3, 7, "KKDRDD", messages, True)])


@pytest.mark.parametrize("costs", COSTS[:3])
def test_reports_match_brute_force(spark, costs):
    repaired_df = repair_conversations(
        make_conversations_df(spark, conversations()), costs
    )
    assert get_executed_plan(repaired_df).count("Exchange hashpartitioning") == 1
    assert_rows(
        report_repairs(repaired_df),
        [expected_report(*item, costs) for item in conversations().items()],
    )


@pytest.mark.parametrize(
    "costs, layout", [(COSTS[0], "many_tasks"), (COSTS[1], "nothing_is_small")]
)
def test_segmented_repair_bounds_segment_size_and_matches_brute_force(
    spark, request, costs, layout
):
    request.getfixturevalue(layout)
    repaired_df = repair_conversations(
        make_conversations_df(spark, conversations()), costs, segment_bytes=2000
    )
    assert_rows(
        report_repairs(repaired_df),
        [expected_report(*item, costs) for item in conversations().items()],
    )
    assert (
        repaired_df.agg(F.max(F.length(F.replace("audit", F.lit("I"))))).first()[0] <= 8
    )


def test_repaired_turns_are_numbered_across_segments_and_match_transcript_digest(spark):
    turns_by_id = conversations()
    rows = repaired_turns(
        repair_conversations(
            make_conversations_df(spark, turns_by_id), COSTS[1], segment_bytes=2000
        )
    ).collect()
    for conv_id, input_turns in turns_by_id.items():
        turns = sorted(row[1:] for row in rows if row.conv_id == conv_id)
        transcript = "\n".join(f"{role}:{text}" for _, role, text, _ in turns)
        assert [row[0] for row in turns] == list(range(len(turns)))
        assert (
            hashlib.sha256(transcript.encode()).hexdigest()
            == expected_report(conv_id, input_turns, COSTS[1])[-1]
        )
        assert {(number, text) for *_, text, number in turns} <= {
            row[::2] for row in input_turns
        } | {(None, "")}


def test_empty_input_returns_no_rows_and_zero_insert_cost_is_rejected(spark):
    assert (
        report_repairs(repair_conversations(make_conversations_df(spark, {}))).collect()
        == []
    )
    with pytest.raises(ValueError):
        EditCosts(insert=0)
