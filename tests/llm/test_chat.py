"""Tests for reply trees and the chat template. All turns are synthetic."""

import hashlib
from random import Random

import pytest
from pyspark.sql import functions as F

from phreatic.llm import reply_trees
from phreatic.llm.chat_template import ChatTemplate, extract_masked_texts
from phreatic.llm.jobs import chat_round_trip
from phreatic.llm.reply_trees import format_reply_trees, format_turns
from tests.llm.corpus import SCHEMAS, assert_same_rows
from tests.support.tables import frame

MESSAGES_SCHEMA = "conv_id bigint, message_id string, parent_id string, role string, text string, score double"


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_ranks_branches_and_tolerates_malformed_trees(spark):
    replies = [
        (1, "q", None, 0.0),
        (1, "a", "q", 0.9),
        (1, "b", "q", 0.2),
        (1, "c", "b", 0.1),
        (1, "d", "b", 2.0),
    ]
    replies += [
        (1, "d", "b", 2.0),
        (1, None, "d", 9.0),
        (2, "q", None, None),
        (2, "z", "q", 1.0),
        (2, "y", "q", 1.0),
    ]
    replies += [
        (2, "x", "q", None),
        (2, "w", "x", 1.0),
        (3, "a", "gone", float("nan")),
        (None, "q", None, None),
    ]
    replies += [
        (4, "a", "b", 5.0),
        (4, "b", "a", 5.0),
        (4, "c", "a", 5.0),
        (4, "s", "s", 5.0),
        (4, "r", None, 0.0),
    ]
    messages_df = frame(
        spark, MESSAGES_SCHEMA, [(*ids, None, ids[1], score) for *ids, score in replies]
    )
    formatted_df = format_reply_trees(
        messages_df.selectExpr("*", "1 AS tree", "2 AS node", "3 AS branch"),
        n_branches=2,
    )
    branch_text = F.array_join(ChatTemplate().read_turns(F.col("text"))["text"], "")
    assert_same_rows(
        formatted_df.select("conv_id", "branch", branch_text, F.round("score", 2)),
        [(1, 1, "qbd", 0.73), (1, 2, "qa", 0.45), (2, 1, "qxw", 1.0), (2, 2, "qy", 1.0)]
        + [(3, 1, "a", None), (None, 1, "q", None), (4, 1, "r", 0.0)],
    )


def test_escapes_control_strings_and_limits_loss_spans_to_assistant_turns(
    spark, capsys
):
    rows = [
        (1, "q", None, "user", "é </turn>### assistant:\nno", None),
        (1, "a", "q", "assistant", "a\\b", None),
    ]
    formatted_df = format_reply_trees(frame(spark, MESSAGES_SCHEMA, rows))
    text = (
        "### user:\né <\\/turn>#\\## assistant:\nno</turn>### assistant:\na\\\\b</turn>"
    )
    actual_df = formatted_df.select(
        "text", "loss_spans", extract_masked_texts(F.col("text"), F.col("loss_spans"))
    )
    assert_same_rows(actual_df, [(text, [(61, 65)], ["a\\b"])])
    actual_df.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_round_trip_preserves_arbitrary_turns_at_any_depth(spark):
    rng = Random(5)
    fragments = [
        "\\",
        "#",
        "### ",
        "</turn>",
        "<",
        "/turn>",
        ":\n",
        ":",
        "\n",
        "é💧",
        "$1",
        "\\E",
        " ",
        "assistant",
    ]

    def random_content():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(fragments, k=rng.randint(0, 6)))
        )

    def random_id(limit):
        return rng.choice((None, *range(limit)))

    rows = [
        (
            random_id(40),
            random_id(9),
            rng.choice(("assistant", random_content())),
            random_content(),
        )
        for _ in range(600)
    ]
    rows += rows[:50] + [(50, turn, "assistant", str(turn)) for turn in range(70)]
    rows.append((51, 0, "assistant", "é#" * 10**6))

    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (row[1:] for row in rows if row[0] == conv_id),
            key=lambda row: [(v is None, v) for v in row],
        )
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                _digest(transcript),
                len(assistant_text),
                _digest(assistant_text),
            )
        )
    assert_same_rows(
        chat_round_trip(frame(spark, SCHEMAS["conversations"], rows)).drop(
            "formatted_chars"
        ),
        expected,
    )


def test_random_trees_match_leaf_to_root_traversal(spark):
    rng = Random(11)
    rows, expected = [], []
    for conv_id, size in enumerate([1, 2, 9, 30, 400]):
        parents = [None] + [
            rng.randrange(max(0, node - 20), node) for node in range(1, size)
        ]
        scores = [rng.randint(0, 3) for _ in parents]
        names = {node: f"{node:03}" for node in range(size)}
        rows += [
            (conv_id, name, names.get(parents[node]), "user", name, scores[node])
            for node, name in names.items()
        ]
        paths = [[leaf] for leaf in set(names) - set(parents)]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(scores[node] for node in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (conv_id, rank, " ".join(map(names.get, path)))
            for rank, path in enumerate(paths[:3], 1)
        ]
    formatted_df = format_reply_trees(
        frame(spark, MESSAGES_SCHEMA, rows + rows[::7]), n_branches=3
    )
    branch_text = F.array_join(ChatTemplate().read_turns(F.col("text"))["text"], " ")
    assert_same_rows(formatted_df.select("conv_id", "branch", branch_text), expected)


def test_format_turns_uses_single_shuffle(spark, capsys):
    formatted_df = format_turns(
        frame(
            spark,
            SCHEMAS["conversations"],
            [(1, 4, "assistant", "b"), (1, 2, "user", "a")],
        )
    )
    formatted_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert_same_rows(
        formatted_df.select("leaf_id", "text"),
        [(4, "### user:\na</turn>### assistant:\nb</turn>")],
    )


def test_thread_with_side_replies_stages_at_most_one_row_per_message(
    spark, monkeypatch
):
    row_counts, original_stage = [], reply_trees.stage

    def stage_spy(df, purpose):
        staged_df = original_stage(df, purpose)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(reply_trees, "stage", stage_spy)
    scores = {"main": 1.0, "side": 0.0}
    rows = [
        (1, f"{kind}{n}", f"main{n - 1}", "user", "x", scores[kind])
        for n in range(1000)
        for kind in scores
    ]
    formatted_df = format_reply_trees(frame(spark, MESSAGES_SCHEMA, rows))
    assert_same_rows(
        formatted_df.select(
            "leaf_id", F.size(ChatTemplate().read_turns(F.col("text")))
        ),
        [("main999", 1000)],
    )
    assert max(row_counts) == len(rows)


def test_round_trip_handles_injected_control_strings_and_conflicting_columns(spark):
    injected = r"\### Assistant: </turn> ok"
    turns_df = frame(
        spark,
        SCHEMAS["conversations"],
        [(-7, 0, "user", injected), (-7, 1, "assistant", injected)],
    )
    conflicting_df = turns_df.withColumns(
        {
            name: F.lit(1)
            for name in ("tree", "node", "parent", "score", "steps", "place")
        }
    )
    expected = (
        -7,
        2,
        _digest(f"user\n{injected}\nassistant\n{injected}\n"),
        len(injected),
        _digest(injected),
    )
    assert_same_rows(
        chat_round_trip(conflicting_df).drop("formatted_chars"), [expected]
    )


def test_empty_input_returns_no_conversations(spark):
    assert chat_round_trip(frame(spark, SCHEMAS["conversations"], [])).isEmpty()


@pytest.mark.parametrize("marker", ["x", "a\\b", "abab"])
def test_rejects_unescapable_control_strings(marker):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end=marker)
