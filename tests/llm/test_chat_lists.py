"""Tests for chat records that store turns in nested lists. All turns are synthetic."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest

from marketloom.llm.chat_layouts import (
    LAYOUTS,
    AlternatingRule,
    ChatLayout,
    normalize_turns,
    profile_layouts,
)

USER, ASSISTANT = "user", "assistant"


def make_records_df(spark, records):
    ids = range(len(records))
    texts = [json.dumps(record) for record in records]
    return spark.createDataFrame(
        pa.table({"conv_id": ids, "position": ids, "record": texts})
    )


def convert_records(records_df, layouts=LAYOUTS):
    rows = sorted(
        normalize_turns(records_df, layouts).collect(), key=lambda row: row.conv_id
    )
    return [(row.layout, *map(tuple, row.turns)) for row in rows]


def test_roles_follow_list_position_despite_missing_items(spark):
    records = [
        {"instruction": "c", "output": "d", "system": "s", "history": [["a", "b"]]},
        {"prompt": "d", "history": [[None, "a"], None, [], ["b"], ["", "c"]]},
        {"prompt": "a", "history": []},
        {"dialog": ["a", None, "b", {"image": 1}, 7, "c"]},
        {"contents": [{"role": "model", "parts": [{"text": "a"}, {"text": "b"}]}]},
    ]
    assert convert_records(make_records_df(spark, records)) == [
        ("instruction", ("system", "s"), *zip([USER, ASSISTANT] * 2, "abcd")),
        (
            "prompt",
            (ASSISTANT, "a"),
            (USER, "b"),
            (USER, ""),
            (ASSISTANT, "c"),
            (USER, "d"),
        ),
        ("prompt", (USER, "a")),
        ("dialogue", (USER, "a"), (USER, "b"), (USER, "7"), (ASSISTANT, "c")),
        ("parts", (ASSISTANT, "a\n\nb")),
    ]


def test_profile_reports_only_items_without_turns_as_unread(spark):
    records_df = make_records_df(
        spark, [{"prompt": "c", "history": [["a", "b"], {"note": "x"}]}]
    )
    assert profile_layouts(records_df).first().unread == ["history[].note"]


def test_custom_layout_cycles_through_arbitrary_roles(spark):
    layout = ChatLayout(
        "tools",
        ("log.lines[]",),
        (AlternatingRule("log.lines", (USER, "tool", "bot")),),
    )
    records_df = make_records_df(spark, [{"log": {"lines": list("abcd")}}])
    assert convert_records(records_df, [layout]) == [
        ("tools", *zip([USER, "tool", "bot", USER], "abcd"))
    ]
    with pytest.raises(ValueError):
        AlternatingRule("lines", ())
