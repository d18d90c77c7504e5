"""Render conversations as training texts with a loss mask, and parse them back.

Turns come from `chat_layouts.normalize_turns`. A typical conversation is shuffled once and becomes
one row. A long one is split across tasks and output as several rows, so that no task or row has to
hold all of it. It is range-partitioned into *segments* (the ``stretch`` column) at sampled records,
so segments stay balanced even when positions are sparse, tied or null. Only records that tie on
position and also share a prefix are always in the same segment.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketloom.llm.expressions import prefix_sums
from marketloom.llm.markers import require_unambiguous_markers
from marketloom.operators.skew import lookup
from marketloom.runtime import checkpointed

PART_CHARS = 1_000_000
PARTS_PER_STRETCH = 8
# Once this limit is reached, segments grow longer instead. The part size is unaffected.
MAX_SEGMENTS = 10_000

_RANGE_KEY_CHARS = 32
_ROWS_PER_BATCH = 512
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `start`, its role, a newline, its text, `end` and a newline.

    Any `start`, `end` or `reserved` marker in a text is escaped by inserting a backslash after its
    first character. A marker that already has backslashes there gets one more, so escaping is
    reversible; all other text is unchanged. Roles are also percent-encoded.

    The loss mask covers the texts of `loss_roles` and, with `loss_on_end`, their end markers.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_end: bool = False

    def __post_init__(self) -> None:
        require_unambiguous_markers(self.markers)
        if any(
            len(marker) < 2 or "\\" in marker or "\n" in marker
            for marker in self.markers
        ):
            raise ValueError(
                "a marker needs two characters, none a backslash or a line feed"
            )

    @property
    def markers(self) -> tuple[str, ...]:
        """The special tokens that must not appear unescaped in a turn's content."""
        return (self.start, self.end, *self.reserved)

    def escaped(self, text: Column) -> Column:
        """Escape the markers in a text."""
        return F.regexp_replace(text, self._first_characters(r"\\*+"), r"$0\\")

    def unescaped(self, text: str) -> str:
        """Reverse the escaping applied by `escaped`."""
        if "\\" not in text:
            return text
        prefix_pattern = self._first_characters(r"\\++")
        return re.sub(rf"({prefix_pattern})\\", r"\1", text)

    def turns_in(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation into (role, text) pairs."""
        for turn in formatted.split(self.start)[1:]:
            role, _, text = turn.removesuffix(f"{self.end}\n").partition("\n")
            yield unquote_plus(self.unescaped(role)), self.unescaped(text)

    def _first_characters(self, backslashes: str) -> str:
        """Build a regex for a marker's first character, followed by `backslashes` and the rest."""
        parts = (
            (re.escape(marker[0]), re.escape(marker[1:])) for marker in self.markers
        )
        return "|".join(f"{first}(?={backslashes}{rest})" for first, rest in parts)


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render each ``conv_id``'s ``turns``, in ``position`` order, as ``text`` and ``loss_spans``.

    Spans have a ``start`` and an exclusive ``end``, in code points. A conversation of up to
    `part_chars` characters becomes one row with ``is_whole`` set. A longer one is split into rows
    of about that size, ordered by ``part``. Splits fall between records, so a long text is never
    split. The split points may vary between calls, but the concatenated text is deterministic.

    Null positions sort last, ties are broken by role and then text, and duplicate rows produce
    duplicate turns. Null ids form one conversation. Rows with null or empty turns add nothing.
    Extra columns are ignored, and empty input gives empty output.
    """
    if part_chars < 1:
        raise ValueError("part_chars must be positive")
    markup_chars = len(template.start) + len(template.end) + 2
    size = F.expr(
        f"aggregate(turns, 0L, (n, own) -> n + length(own.role || own.text) + {markup_chars})"
    )
    sized_df = records.select("conv_id", "position", "turns", size.alias("size"))
    # Including `is_whole` in the keys lets a downstream filter on it be pushed below the shuffle.
    segment_keys = ("conv_id", "is_whole", "stretch")
    sort_keys = ("is_last", "position", "turns")
    window = Window.partitionBy(*segment_keys).orderBy(*sort_keys)
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    part_idx = F.floor(F.zeroifnull(F.sum("size").over(preceding_rows)) / part_chars)
    parts = (
        _assign_segments(sized_df, part_chars)
        .withColumn("is_last", F.isnull("position"))
        .withColumn("part", F.shiftleft("stretch", 32) + part_idx)
        .groupBy(*segment_keys, "part")
        .agg(
            F.collect_list(F.struct(*sort_keys)).alias("records"),
            F.sum("size").alias("size"),
        )
        .withColumn(
            "turns", F.flatten(F.array_compact(F.sort_array("records")["turns"]))
        )
    )
    return _render_parts(parts.where("size > 0"), template)


def compute_chat_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each `format_chats` conversation from its text and spans, and compute its digests.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for all ``n_turns`` turns.
    ``loss_sha256`` hashes the ``loss_chars`` unescaped code points under the loss mask. A hash
    cannot be split across tasks, so a long conversation streams through one task, part by part.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row.as_py() for batch in batches for row in batch.to_struct_array())
        conversations = groupby(parts, itemgetter("conv_id"))
        digests = (
            (conv_id, *_parse_and_digest(group, template))
            for conv_id, group in conversations
        )
        for rows in batched(digests, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), _DIGEST_SCHEMA)

    parts = chats.selectExpr(
        "bigint(conv_id) AS conv_id", "part", "is_whole", "text", "loss_spans"
    )
    multipart_df = parts.where("NOT is_whole").repartition("conv_id")
    ordered_df = parts.where("is_whole").union(
        multipart_df.sortWithinPartitions("conv_id", "part")
    )
    return ordered_df.mapInArrow(digest_partition, from_arrow_schema(_DIGEST_SCHEMA))


def _assign_segments(sized_df: DataFrame, part_chars: int) -> DataFrame:
    """Add ``is_whole`` and the segment id ``stretch``, which is 0 for unsplit conversations."""
    keyed_df = sized_df.withColumn("key", F.struct("conv_id"))
    totals = keyed_df.groupBy("key").agg(F.sum("size").alias("total"))
    oversized_df = checkpointed(totals.where(F.col("total") > part_chars))
    n_oversized, oversized_chars = oversized_df.agg(
        F.count("*"), F.sum("total")
    ).first()
    flagged_df = lookup(
        keyed_df, oversized_df, n_oversized, ["key"], ["position", "turns"]
    ).selectExpr(
        *sized_df.columns,
        "total IS NULL AS is_whole",
        "if(total IS NULL, 0L, NULL) AS stretch",
    )
    if not n_oversized:
        return flagged_df
    n_segments = min(
        math.ceil(oversized_chars / (PARTS_PER_STRETCH * part_chars)), MAX_SEGMENTS
    )
    partitioned_df = checkpointed(flagged_df.where("NOT is_whole")).repartitionByRange(
        n_segments, *_range_key()
    )
    segmented_df = partitioned_df.withColumn(
        "stretch", F.spark_partition_id().cast("bigint")
    )
    return flagged_df.where("is_whole").union(checkpointed(segmented_df))


def _range_key() -> list[Column]:
    """Return a range-partitioning key consistent with record order and small enough to sample."""
    first_turn = F.get("turns", 0)
    prefix_len = F.lit(_RANGE_KEY_CHARS)
    text_prefix = F.when(
        F.length(first_turn["role"]) < prefix_len,
        F.left(first_turn["text"], prefix_len),
    )
    position_keys = F.col("conv_id"), F.isnull("position"), F.col("position")
    return [*position_keys, F.left(first_turn["role"], prefix_len), text_prefix]


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render the ``turns`` of each part as its ``text`` and ``loss_spans``."""
    suffix = f"{template.end}\n"

    def render_turn(turn: Column) -> Column:
        head = F.concat(
            F.lit(template.start), template.escaped(F.url_encode(turn["role"]))
        )
        is_loss_role = turn["role"].isin(list(template.loss_roles))
        body = F.concat(F.lit("\n"), template.escaped(turn["text"]), F.lit(suffix))
        return F.struct(
            head.alias("head"), body.alias("body"), is_loss_role.alias("learnt")
        )

    def build_loss_span(turn: Column, turn_end: Column) -> Column:
        start = turn_end - F.length(turn["body"]) + 1
        end = turn_end - (1 if template.loss_on_end else len(suffix))
        return F.when(turn["learnt"], F.struct(start.alias("start"), end.alias("end")))

    texts = F.transform("turns", lambda turn: F.concat(turn["head"], turn["body"]))
    end_offsets = prefix_sums(
        F.transform(texts, lambda text: F.length(text).cast("bigint"))
    )
    return parts.withColumn("turns", F.transform("turns", render_turn)).select(
        "conv_id",
        "part",
        "is_whole",
        F.array_join(texts, "").alias("text"),
        F.array_compact(F.zip_with("turns", end_offsets, build_loss_span)).alias(
            "loss_spans"
        ),
    )


def _parse_and_digest(
    parts: Iterable[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    n_turns = 0
    turns_hash = sha256()
    loss_chars = 0
    loss_hash = sha256()
    formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.turns_in(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescaped(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
