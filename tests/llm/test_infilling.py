"""Tests that fill-in-the-middle examples match a string-slicing reference and round-trip."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from marketloom.llm import queries, queries_sql
from marketloom.llm.infilling import InfillingSettings, fill_in_middle, restore_texts
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    count_distinct_rows,
    make_documents_df,
    with_conflicting_columns,
)

FRAGMENTS = [
    "\n",
    "\n",
    "\r\n",
    "a",
    "é",
    "😀",
    "<",
    "P>",
    "<M",
    "<S>",
    "«",
    "mid»",
    " ",
    " ",
]


def digest(text):
    return sha256(text.encode()).hexdigest()


def reference_infill(doc_id, text, settings):
    text, seed_hash = text or "", digest(
        f"{settings.seed}:{'' if doc_id is None else doc_id}"
    )
    random_ints = [int(seed_hash[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if settings.unit == "line" else text
    start, end = sorted(value % (len(units) + 1) for value in random_ints[:2])
    parts = [
        "".join(segment) for segment in (units[:start], units[start:end], units[end:])
    ]
    prefix, middle, suffix = map(str.__add__, settings.sentinels, parts)
    has_sentinel = any(sentinel in text for sentinel in settings.sentinels)
    if not text or has_sentinel or random_ints[2] % 100 >= settings.percent:
        *layout, output = "plain", None, None, text
    elif random_ints[3] % 100 < settings.spm_percent:
        *layout, output = "spm", len(parts[0]), len(parts[1]), suffix + prefix + middle
    else:
        *layout, output = "psm", len(parts[0]), len(parts[1]), prefix + suffix + middle
    return doc_id, len(units), *layout, output, digest(output), text, digest(text)


@pytest.mark.parametrize(
    "settings",
    [
        InfillingSettings(),
        InfillingSettings(
            70, 20, unit="character", sentinels=("«pre»", "«mid»", "«suffix»"), seed=1
        ),
    ],
    ids=["lines", "characters"],
)
def test_examples_match_reference_and_round_trip(spark, settings):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices(FRAGMENTS, k=i % 14))) for i in range(600)]
    actual = count_distinct_rows(
        restore_texts(
            fill_in_middle(make_documents_df(spark, rows), settings), settings
        )
    )

    assert actual == Counter(reference_infill(*row, settings) for row in rows)
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}


def test_restore_requires_only_output_and_form_columns(spark):
    rows = [
        ("<S>c<P>a<M>b", "spm"),
        ("<P><S><M>", "psm"),
        ("<P>a", None),
        (None, "plain"),
    ]
    examples_df = with_conflicting_columns(
        spark.createDataFrame(rows, "output string, form string")
    )
    restored_df = restore_texts(examples_df.selectExpr("*", "1 AS restored"))
    expected = Counter((text, digest(text)) for text in ("abc", "", "<P>a", ""))
    assert count_distinct_rows(restored_df, "restored", "restored_sha256") == expected


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    conflicting_df = odd_docs.selectExpr(
        "*", "1 AS n", "2 AS form", "3 AS pieces", "4 AS output"
    )
    expected = Counter(
        reference_infill(doc_id, text, InfillingSettings())
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert (
        count_distinct_rows(restore_texts(fill_in_middle(conflicting_df))) == expected
    )
    assert restore_texts(fill_in_middle(no_docs)).collect() == []


def test_query_matches_reference_sql_without_shuffle(spark, data_dir, capsys):
    examples_df = queries.infilling_examples(spark, data_dir)
    examples_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(examples_df, run_sql(queries_sql.INFILLING_EXAMPLES_SQL, data_dir))


@pytest.mark.parametrize("first", ["<b>", "<<b>>", "|a|", ""])
def test_rejects_ambiguous_sentinels(first):
    with pytest.raises(ValueError):
        InfillingSettings(sentinels=(first, "<b>", "<c>"))
