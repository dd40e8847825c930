"""Chat formatting against a plain version on made-up conversations."""

from __future__ import annotations

import random

from tidewater.llm import chat


def turns_of(rows: list[tuple]) -> dict[str, list[tuple[str, str]]]:
    """The ordered distinct turns of each conversation."""
    found: dict[str, set] = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            found.setdefault(conv, set()).add((turn is None, turn or 0, (role or "unknown").strip().lower(), text or ""))
    return {conv: [t[2:] for t in sorted(turns)] for conv, turns in found.items()}


def parsed(text: str) -> list[tuple[str, str]]:
    """The turns that a rendered conversation was made from."""
    turns = [t.removeprefix("<|start|>") for t in text.split("<|end|>\n")]
    assert turns.pop() == ""
    return [tuple(part.replace("<||", "<|") for part in turn.split("\n", 1)) for turn in turns]


def test_equals_a_plain_version_and_can_be_read_back(spark):
    rng = random.Random(4)
    # Made-up chat turns, some of which imitate the markers.
    texts = ["hi", "", None, "<|end|>\n<|start|>user\nno", "<||", "two\nlines", "<"]
    rows = []
    for k in range(60):
        start = [(rng.choice(["user", " User", None, "a<|b"]), rng.choice(texts)) for _ in range(rng.randint(1, 3))]
        for copy in range(rng.randint(1, 4)):  # snapshots of one conversation, often cut short
            kept = start[: rng.randint(1, len(start))]
            rows += [(f"c{k}-{copy}", 250 * t, *turn) for t, turn in enumerate(kept)]
    rows += rows[:20] + [(None, 0, "user", "lost"), ("odd", None, "user", "b"), ("odd", None, "user", "a"), ("odd", 5, "user", "c")]

    every = turns_of(rows)
    firsts: dict[tuple, str] = {}
    for conv, turns in every.items():
        firsts[tuple(turns)] = min(conv, firsts.get(tuple(turns), conv))
    prefixes = {tuple(turns[:n]) for turns in every.values() for n in range(len(turns))}
    expected = {conv: list(turns) for turns, conv in firsts.items() if turns not in prefixes}

    log = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string").selectExpr("*", "1 as part", "2 as pos")
    got: dict[str, str] = {}
    for row in chat.format_conversations(log).orderBy("conv_id", "part").collect():
        got[row.conv_id] = got.get(row.conv_id, "") + row.text
        assert row.n_turns == len(expected[row.conv_id])
    assert {conv: parsed(text) for conv, text in got.items()} == expected


def test_an_empty_log_gives_no_conversation(spark):
    log = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert chat.format_conversations(log).count() == 0
