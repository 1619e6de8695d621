"""Chats from event logs: all events and texts here are made up for the tests."""

from __future__ import annotations

from wagespark.llm import chat_log

EVENTS = "conv_id long, seq long, message long, event string, role string, text string"


def _messages(spark, rows, schema=EVENTS):
    found = chat_log.fold(spark.createDataFrame(rows, schema)).collect()
    return sorted((r["conv_id"], r["message"], r["role"], r["text"]) for r in found)


def test_events_fold_into_final_messages(spark):
    rows = [
        (1, 1, 0, "message", "user", "What is tee?"), (1, 2, 0, "edit", "user", "What is tea?"),
        (1, 3, 1, "delta", "assistant", "A "), (1, 4, 1, "delta", "assistant", "drink."),
        (1, 4, 1, "delta", "assistant", "drink."),  # delivered twice
        (1, 5, 2, "message", "user", "Thanks"),
        (1, 6, 1, "regenerate", None, None), (1, 8, 1, "delta", "assistant", "leaf."),
        (1, 7, 1, "delta", "assistant", "A hot "),
        (1, 9, 2, "message", "user", "Better"),
        (2, 1, 0, "message", "user", None),
        (2, 2, 1, "message", "assistant", "gone"), (2, 3, 0, "regenerate", "user", "new start"),
    ]
    assert _messages(spark, rows) == [
        (1, 0, "user", "What is tea?"), (1, 1, "assistant", "A hot leaf."), (1, 2, "user", "Better"),
        (2, 0, "user", "new start")]


def test_rendered_chats_read_back(spark):
    texts = ["", "plain", "\\", "\\\\<turn user>\n", "</turn>\n<\\/turn>", "a\n</turn", "é漢🙂 </turn>\n", "x" * 200_000]
    roles = ["user", "assistant", "odd role>\n</turn>", "", None]
    rows = [(c, i, roles[(c + i) % 5], text) for c in range(5) for i, text in enumerate(texts + [None])]
    messages = spark.createDataFrame(rows, "conv_id long, message long, role string, text string")
    found = {r["conv_id"]: r for r in chat_log.read_back(chat_log.render(messages)).collect()}
    assert len(found) == 5
    for conv_id, row in found.items():
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv_id]
        assert [tuple(turn) for turn in row["turns"]] == own
        assert row["loss_text"] == "".join(text for role, text in own if role == "assistant")
        assert row["text"].count("</turn>\n") == len(own)


def test_missing_values_and_further_columns(spark):
    rows = [(None, None, None, "message", None, None, 5), (None, 1, None, "delta", None, "a", 5)]
    found = _messages(spark, rows, EVENTS + ", set_anew long")
    assert found == [(None, None, None, "a")]
    empty = spark.createDataFrame([], EVENTS)
    assert chat_log.read_back(chat_log.render(chat_log.fold(empty))).count() == 0
