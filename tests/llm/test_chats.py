"""Tests for chat layout normalization, chat formatting and round-trip parsing.

All conversations are synthetic, including the turn injection attempts.
"""

from __future__ import annotations

import json
import random
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketloom.llm import chat_format
from marketloom.llm.chat_format import ChatTemplate, compute_chat_digests, format_chats
from marketloom.llm.chat_layouts import (
    ForEachRule,
    FixedRoleRule,
    ChatLayout,
    normalize_turns,
    profile_layouts,
)
from marketloom.operators import skew
from tests.compare import collect_column
from tests.llm.corpora import LONG_TEXT, with_conflicting_columns

SYSTEM = ("system", "Be brief.")
USER = ("user", "Why?")
ANSWER = ("assistant", "Because.")
CONTENT_PARTS = [
    {"type": "text", "text": "Why?"},
    {"type": "image", "url": "x"},
    {"text": "Say."},
]
RECORD_CASES = [
    (
        {
            "messages": [
                {"role": "user", "content": CONTENT_PARTS},
                {"role": "assistant", "content": 42},
            ]
        },
        ("messages", [("user", "Why?\n\nSay."), ("assistant", "42")]),
    ),
    (
        {
            "conversations": [{"from": "human", "value": "Why?"}, {"from": "gpt"}],
            "system": "Hi.",
        },
        ("speakers", [("system", "Hi."), USER, ("assistant", "")]),
    ),
    (
        {"turns": [{"assistant": "Because.", "user": "Why?"}, {"user": "Why?"}]},
        ("exchanges", [USER, ANSWER, USER]),
    ),
    (
        {"instruction": "Why?", "input": "", "output": "Because."},
        ("instruction", [USER, ANSWER]),
    ),
    (
        {"output": "Because.", "input": "", "instruction": "Why?"},
        ("instruction", [USER, ANSWER]),
    ),
    (
        {"instruction": "Why?", "context": "So."},
        ("instruction", [("user", "Why?\n\nSo.")]),
    ),
    (
        {"prompt": "Why?", "response": "Because.", "instruction": None},
        ("prompt", [USER, ANSWER]),
    ),
    (
        {"question": "Why?", "answer": "Because.", "prompt": "1"},
        ("question", [USER, ANSWER]),
    ),
    (
        {"role": "user", "text": "Why?", "meta": {"tags": ["a"]}},
        ("single message", [USER]),
    ),
    ({"role": None}, ("single message", [("", "")])),
    ({"chosen": "Because.", "input": "Why?"}, (None, None)),
    ("Why?", (None, None)),
]
FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|endoftext|>",
    "<",
    "\\",
    "|im_end|>",
    "\n",
    "é😀$0",
]
ROLES = ["user", "assistant", "assistant", "tool call\n<|im_end|>%41+", None]


def convert_message_rows(spark, rows):
    """Convert (conv_id, position, role, text) tuples to a DataFrame of normalized turns."""
    column_types = {
        "conv_id": pa.int64(),
        "position": pa.int64(),
        "role": pa.utf8(),
        "text": pa.utf8(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    records_df = spark.createDataFrame(table).withColumn(
        "record", F.struct("role", "text")
    )
    return normalize_turns(
        with_conflicting_columns(records_df).withColumn("turns", F.lit(1))
    )


def compute_expected_digests(rows):
    conversations = {}
    for conv_id, position, role, text in rows:
        turn = position is None, position, role or "", text or ""
        conversations.setdefault(conv_id, []).append(turn)
    digests = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        digests[conv_id] = len(turns), transcript_hash, len(loss_text), loss_hash
    return digests


def collect_chat_digests(chats_df):
    return {row[0]: row[1:-1] for row in compute_chat_digests(chats_df).collect()}


@pytest.fixture(scope="module")
def json_records(spark):
    texts = [
        *(json.dumps(record) for record, _ in RECORD_CASES),
        '{"prompt": "cut',
        None,
    ]
    table = pa.table(
        {"conv_id": range(len(texts)), "position": [0] * len(texts), "record": texts}
    )
    return spark.createDataFrame(table)


@pytest.mark.parametrize("max_broadcast_rows", [skew.MAX_BROADCAST_ROWS, 0])
def test_normalizes_every_layout_to_turns(
    json_records, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    actual = (
        normalize_turns(json_records)
        .orderBy("conv_id")
        .select("layout", "turns")
        .collect()
    )
    assert actual == [
        *(expected for _, expected in RECORD_CASES),
        (None, None),
        (None, None),
    ]


def test_profile_counts_records_per_path_set_and_reports_unread_paths(json_records):
    profile = {tuple(row.paths): row for row in profile_layouts(json_records).collect()}

    assert len({row.fingerprint for row in profile.values()}) == len(profile) == 11
    assert profile["input", "instruction", "output"].records == 2
    assert profile["meta.tags[]", "role", "text"].unread == ["meta.tags[]"]
    assert profile["chosen", "input"][2:] == (1, None, ["chosen", "input"])
    assert profile["",][2:4] == (3, None)


def test_supports_declarative_custom_layout(spark):
    rules = (
        FixedRoleRule("user", ("asked.text",)),
        FixedRoleRule("assistant", ("replies[]",)),
    )
    ticket_layout = ChatLayout(
        "ticket", ("log.steps[].asked.text",), (ForEachRule("log.steps", rules),)
    )
    record = json.dumps(
        {"log": {"steps": [{"asked": {"text": "Why?"}, "replies": ["A.", "B."]}]}}
    )
    records_df = spark.createDataFrame(
        [(1, 0, record)], "conv_id int, position int, record string"
    )
    assert normalize_turns(records_df, [ticket_layout]).first().turns == [
        USER,
        ("assistant", "A.\n\nB."),
    ]


@pytest.mark.parametrize("loss_on_end", [False, True])
def test_formats_conversation_with_loss_mask(spark, loss_on_end):
    rows = [(1, 1, "assistant", r"é <|im_end|> <\|im_end|> a\b"), (1, 0, *USER)]
    chat = format_chats(
        convert_message_rows(spark, rows), ChatTemplate(loss_on_end=loss_on_end)
    ).first()
    escaped = r"é <\|im_end|> <\\|im_end|> a\b"

    assert chat.is_whole and chat.text == (
        f"<|im_start|>user\nWhy?<|im_end|>\n<|im_start|>assistant\n{escaped}<|im_end|>\n"
    )
    loss_texts = [chat.text[start:end] for start, end in chat.loss_spans]
    assert loss_texts == [escaped + "<|im_end|>" * loss_on_end]


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    rng = random.Random(1)
    rows = [
        (i // 4, i, rng.choice(ROLES), "".join(rng.choices(FRAGMENTS, k=i % 9)))
        for i in range(800)
    ]
    chats_df = format_chats(convert_message_rows(spark, rows))
    for text in collect_column(chats_df, "text"):
        assert [text.count(marker) for marker in ChatTemplate().markers] == [4, 4, 0]
    assert collect_chat_digests(chats_df) == compute_expected_digests(rows)


def test_skewed_conversation_is_split_without_data_loss(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "PARTS_PER_STRETCH", 4)
    rows = [(i % 3 and i, i * 7, ROLES[i % 2], f"turn {i}") for i in range(3000)]
    rows += [(0, None, *ANSWER), *[(1, 5, "assistant", f"tie {i}") for i in range(150)]]
    chats_df = format_chats(convert_message_rows(spark, rows), part_chars=2000)
    parts_pdf = chats_df.select(
        "conv_id", "is_whole", F.length("text").alias("size"), "part"
    ).toPandas()

    assert parts_pdf["size"].max() < 2100 and set(
        parts_pdf.conv_id[~parts_pdf.is_whole]
    ) == {0, 1}
    assert (parts_pdf.part[parts_pdf.conv_id == 0] // 2**32).nunique() >= 5
    assert collect_chat_digests(chats_df) == compute_expected_digests(rows)


@pytest.mark.parametrize(
    "positions", [[*range(1999), 2**62], [5] * 1000 + [None] * 1000]
)
def test_ranges_stay_balanced_with_position_gaps_ties_and_nulls(spark, positions):
    roles = ["user", "assistant", "tool " * 7 + "a", "tool " * 7 + "b", *["user"] * 16]
    rows = [
        (None, position, roles[i % 20], f"turn {i} " * 9)
        for i, position in enumerate(positions)
    ]
    rows.append((1, 0, *USER))
    chats_df = format_chats(convert_message_rows(spark, rows), part_chars=2000)
    parts_by_range = chats_df.where("NOT is_whole").groupBy(F.shiftright("part", 32))
    sizes = collect_column(
        parts_by_range.agg(F.sum(F.length("text")).alias("size")), "size"
    )

    assert max(sizes) < sum(sizes) / 6
    assert collect_chat_digests(chats_df) == compute_expected_digests(rows)


def test_unskewed_conversations_are_shuffled_once(spark, capsys):
    digests_df = compute_chat_digests(
        format_chats(convert_message_rows(spark, [(1, 0, *USER), (2, 0, *ANSWER)]))
    )
    assert len(digests_df.collect()) == 2
    digests_df.explain()
    final_plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert final_plan.count("Exchange hashpartitioning") == 1


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, 0, "assistant", None),
        (1, 1, None, None),
        (2, None, *ANSWER),
        (2, 2**63 - 1, "assistant", LONG_TEXT * 2),
        (2, -(2**63), "user", ""),
        (3, 0, *USER),
        (3, 0, *ANSWER),
        (3, 0, *ANSWER),
        (None, 1, *ANSWER),
        (None, 0, *SYSTEM),
    ]
    turns_df = with_conflicting_columns(convert_message_rows(spark, rows)).withColumn(
        "stretch", F.lit("extra")
    )
    unparsed_df = turns_df.limit(1).withColumns(
        {"conv_id": F.lit(9), "turns": F.lit(None)}
    )
    assert collect_chat_digests(
        format_chats(turns_df.union(unparsed_df))
    ) == compute_expected_digests(rows)
    assert collect_chat_digests(format_chats(convert_message_rows(spark, []))) == {}


@pytest.mark.parametrize("end", ["<|im_start|>", "##", "$", "<end>\n", "<\\end>"])
def test_rejects_markers_that_cannot_be_escaped(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)
