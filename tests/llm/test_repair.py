"""Test conversation repair against exhaustive search. All turns are synthetic."""

import random
import re
import time
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import TURNS, table, with_extra_columns
from tests.llm.plain_conversations import (
    find_best_repair,
    group_by_conversation,
    detect_faults,
    build_repair_report,
    sha256,
)
from tests.tables import largest_task_share, get_physical_plan, collect_sorted_rows
from wattwarden.llm.edit_search import find_min_cost_path, crossings, route
from wattwarden.llm.queries import build_repair_report_with_digests
from wattwarden.llm.repair import (
    BYTES_PER_ROW,
    repair_conversations,
    repair_report,
    get_repaired_turns,
)

ROLES = ["user", "assistant", "system", "tool", "", None]
TEXTS = ["Again.", "Again.", "cut off", "Why?\t\n", "", " \x0b", None, "Yes! ", "é😀!"]
CONFLICTING_COLUMNS = (
    "key",
    "segment",
    "rows",
    "shape",
    "copies",
    "plan",
    "is_long",
    "salt",
)


def turns(spark, rows):
    return with_extra_columns(
        spark.createDataFrame(table(TURNS, rows)), *CONFLICTING_COLUMNS
    )


def random_rows(seed, sizes):
    rng = random.Random(seed)
    rows = [
        (
            conv_id,
            rng.choice([turn] * 12 + [None, turn - 1, turn + 7]),
            rng.choice([ROLES[turn % 2]] * 8 + ROLES),
            rng.choice([f"Turn {turn}."] * 12 + TEXTS),
        )
        for conv_id, size in enumerate(sizes)
        for turn in range(size)
    ]
    rows += rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def expected_repair(shape):
    faults = [
        "blank" if code == "x" else "truncated" if code.isupper() else None
        for code in shape
    ]
    return find_best_repair([(0, code.lower(), "") for code in shape], faults)[:2]


def enumerate_repairs(shape):
    """Yield (cost, audit) for every edit sequence that gives a valid role order, with up to two insertions per position."""
    insertions = [
        ("I" * len(roles), roles, 2 * len(roles))
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for code in shape:
        keep_edits = (
            [("K", code.lower(), 0), ("R", "u", 2), ("R", "a", 2)]
            if code != "x"
            else []
        )
        choices += [
            [
                ("D", "", 3),
                *(
                    (edit, role, cost + code.isupper())
                    for edit, role, cost in keep_edits
                ),
            ],
            insertions,
        ]
    for edits in product(*choices):
        audit, roles, costs = zip(*edits)
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            yield sum(costs), "".join(audit)


def test_min_cost_path_matches_exhaustive_search():
    shapes = [
        "".join(codes)
        for size in range(3)
        for codes in product("suaoSUAOx", repeat=size)
    ]
    for shape in [*shapes, "sss", "uuu", "axa", "sOu", "Uoa", "aus"]:
        path = find_min_cost_path(shape)
        assert (
            (path.cost, path.audit)
            == min(enumerate_repairs(shape))
            == expected_repair(shape)
        )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(st.text("uauasoSUAOx", min_size=1, max_size=6), min_size=1, max_size=6))
def test_segmented_search_matches_full_search(segments):
    full_path = find_min_cost_path("".join(segments))
    assert (full_path.cost, full_path.audit) == expected_repair("".join(segments))
    paths = [
        find_min_cost_path(shape, *endpoints)
        for shape, endpoints in zip(segments, route([*map(crossings, segments)]))
    ]
    assert "".join(path.audit for path in paths) == full_path.audit


@pytest.mark.parametrize("rows", ["ua", "u", "s", "uoa", "Uso"])
def test_worst_case_segments_avoid_exponential_runtime(rows):
    start_time = time.process_time()
    assert crossings((rows * 256)[:256])
    assert time.process_time() - start_time < 2


def test_repairs_example_conversation(spark):
    messages = [
        "system:Be brief.",
        "user:Hi.",
        "user:Hi.",
        "user:Help me",
        "assistant: ",
        "user:Thanks!",
        "assistant:Bye.",
    ]
    rows = [
        (7, turn, *line.split(":"))
        for turn, line in zip([0, 1, 1, 2, 5, 6, 7], messages)
    ]
    segments = repair_conversations(turns(spark, rows))
    assert get_physical_plan(segments).count(") Exchange") == 1
    assert collect_sorted_rows(repair_report(segments)) == [
        (7, 2, 1, 1, 1, 2, 9, "KKDRDKK")
    ]
    repaired = [
        "system:Be brief.",
        "user:Hi.",
        "assistant:Help me",
        "user:Thanks!",
        "assistant:Bye.",
    ]
    assert collect_sorted_rows(get_repaired_turns(segments)) == [
        (7, turn, *line.split(":")) for turn, line in enumerate(repaired)
    ]


@pytest.mark.parametrize("segment_rows", [3, 256])
def test_handles_edge_case_rows_and_skewed_conversation(
    spark, no_broadcasts, segment_rows
):
    rows = random_rows(segment_rows, [700, *[1, 2, 3, 5, 8, 9] * 50])
    rows += [
        (None, None, None, None),
        (None, 3, "user", "Whose?"),
        *[(0, 9, "user", "Flood.")] * 300,
    ]
    rows += [
        (1000, turn, ROLES[turn % 2], f"{turn} " * 40 * BYTES_PER_ROW)
        for turn in range(4)
    ]
    segments = repair_conversations(turns(spark, rows), segment_rows=segment_rows)
    conversations = group_by_conversation(rows)
    assert {
        row[0]: row[1:] for row in collect_sorted_rows(repair_report(segments))
    } == {
        conv_id: build_repair_report(conv_turns)[:-1]
        for conv_id, conv_turns in conversations.items()
    }
    repaired = group_by_conversation(collect_sorted_rows(get_repaired_turns(segments)))
    for conv_id, conv_turns in conversations.items():
        assert [turn[1:] for turn in repaired.get(conv_id, [])] == find_best_repair(
            conv_turns, detect_faults(conv_turns)
        )[2]
    assert segments.where("conv_id = 1000").count() > 1
    assert (
        segment_rows > 3
        or largest_task_share(segments.where("conv_id = 0").select("segment")) < 0.3
    )


def test_digests_cover_long_and_empty_conversations(spark):
    rows = [
        *random_rows(1, [60, 2, 4, 30]),
        *((4, turn, "user", " ") for turn in range(9)),
    ]
    rows += [
        (5, turn, ROLES[turn % 2], f"Turn {turn}." if turn < 99 or turn > 600 else "")
        for turn in range(700)
    ]
    expected = [
        (conv_id, *build_repair_report(group_by_conversation(rows).get(conv_id, [])))
        for conv_id in range(7)
    ]
    assert (
        collect_sorted_rows(
            build_repair_report_with_digests(
                turns(spark, rows), spark.range(7).toDF("conv_id")
            )
        )
        == expected
    )
    assert expected[-1] == (6, 0, 0, 0, 0, 0, 0, "", sha256(""))


def test_empty_input_returns_empty_report(spark):
    assert not repair_report(repair_conversations(turns(spark, []))).collect()
