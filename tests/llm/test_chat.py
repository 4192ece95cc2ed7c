"""Tests for chat training examples. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from courtlake.llm.chat import (
    audit_examples,
    parse_turns,
    build_prefix_target_examples,
    trained_text,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CONTROL_FRAGMENTS = [
    "\\",
    "#",
    "###",
    "</turn>",
    "</turn",
    ">",
    "\n",
    ": ",
    "### assistant: ",
    *"behc😀",
]


def make_adversarial_rows():
    rng = random.Random(0)

    def adversarial_text():
        return "".join(rng.choices(CONTROL_FRAGMENTS, k=rng.randrange(8)))

    def make_row(text):
        role = rng.choice(
            ["user", "assistant", "assistant", "system", None, adversarial_text()]
        )
        return rng.randrange(30), rng.choice([None, *range(-2, 9)]), role, text

    rows = [
        make_row(text)
        for text in [*EDGE_CASE_TEXTS, *(adversarial_text() for _ in range(200))]
    ]
    return rows + rows[:20]


def group_sorted_turns(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        key: [turn[2:] for turn in sorted(turns)]
        for key, turns in conversations.items()
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_builds_one_example_per_reply_with_preceding_turns(spark):
    messages = [
        ("user", "hi"),
        ("assistant", "yo"),
        ("user", "2+2?"),
        ("assistant", "4"),
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(messages)]
    rows += [
        (1, 4, "user", "ok"),
        (2, 0, "user", "anyone?"),
        (None, 0, "assistant", "lost"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("example", F.lit("x"))
    first = "### user: hi</turn>\n### assistant: yo</turn>\n"
    second = f"{first}### user: 2+2?</turn>\n### assistant: 4</turn>\n"
    assert sorted(build_prefix_target_examples(turns).collect()) == [
        (1, 0, 2, 0, first, 35, 37),
        (1, 1, 2, 0, second, 82, 83),
    ]


@pytest.mark.parametrize("turns_per_part", [1, 3, 1024])
def test_adversarial_turns_round_trip(spark, turns_per_part):
    rows = make_adversarial_rows()
    examples = build_prefix_target_examples(
        spark.createDataFrame(rows, SCHEMA), False, turns_per_part
    )
    parsed = examples.select(
        "conv_id", "example", "part", parse_turns("text"), trained_text()
    )
    actual = defaultdict(lambda: ([], ""))
    for conv_id, example, _, turns, part_target in sorted(parsed.collect()):
        context, target = actual[conv_id, example]
        actual[conv_id, example] = context + turns, target + part_target
    expected = {}
    for conv_id, turns in group_sorted_turns(rows).items():
        replies = [n for n, (role, _) in enumerate(turns) if role == "assistant"]
        expected |= {
            (conv_id, k): (turns[: n + 1], turns[n][1]) for k, n in enumerate(replies)
        }
    assert actual == expected


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_audit_counts_each_turn_and_reply_once(spark, turns_per_part):
    rows = make_adversarial_rows()
    examples = build_prefix_target_examples(
        spark.createDataFrame(rows, SCHEMA), True, turns_per_part
    )
    audits = collect_by_id(audit_examples(examples), "conv_id")
    assert audits.keys() == group_sorted_turns(rows).keys()
    for conv_id, turns in group_sorted_turns(rows).items():
        lines = "".join(f"{role}\n{text}\n" for role, text in turns)
        replies = "".join(text for role, text in turns if role == "assistant")
        assert audits[conv_id][1:5] == (
            len(turns),
            sha256(lines),
            len(replies),
            sha256(replies),
        )


def test_empty_input_produces_empty_audit(spark):
    assert (
        audit_examples(
            build_prefix_target_examples(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )
