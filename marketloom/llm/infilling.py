"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022): move each text's middle to the end.

A document is a piece table over two buffers, its text and the sentinels. Two split points give a
prefix, middle and suffix, each preceded by its sentinel, and a *form* is a permutation of these six
pieces. Splitting an output at its sentinels and applying the inverse permutation restores the text.
No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.corpus import text_or_empty
from marketloom.llm.expressions import let
from marketloom.llm.markers import require_unambiguous_markers
from marketloom.llm.piece_table import (
    PieceTable,
    split_piece,
    invert_permutation,
    permute_pieces,
    full_buffer_piece,
)

PLAIN, PSM, SPM = "plain", "psm", "spm"
UNITS = ("line", "character")

# In text order, pieces 1, 3 and 5 are the prefix, middle and suffix; 0, 2 and 4 are their sentinels.
_PIECE_ORDERS = {PSM: (0, 1, 4, 5, 2, 3), SPM: (4, 5, 0, 1, 2, 3)}


@dataclass(frozen=True)
class InfillingSettings:
    """Settings for splitting and reordering texts.

    Attributes:
        percent: the percentage of documents to transform.
        spm_percent: the percentage of transformed documents in suffix-prefix-middle (SPM) order.
        unit: split after a whole ``line``, including its line feed, or after any ``character``.
        sentinels: the tokens that mark the prefix, middle and suffix.
        seed: combined with the document id to determine the split points and the form.
    """

    percent: int = 100
    spm_percent: int = 50
    unit: str = "line"
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    seed: int = 7

    def __post_init__(self) -> None:
        require_unambiguous_markers(self.sentinels)
        if self.unit not in UNITS or len(self.sentinels) != 3:
            raise ValueError(f"there must be three sentinels, and a unit among {UNITS}")
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percent and spm_percent must lie between 0 and 100")


def fill_in_middle(
    docs: DataFrame, settings: InfillingSettings = InfillingSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` with its FIM ``output`` and that text's ``output_sha256``.

    ``n`` is the number of units in the text, and each split point ranges from 0 to n. Equal split
    points give an empty middle. ``prefix_chars`` and ``middle_chars`` are in code points. When
    ``form`` is ``plain`` they are null and the output is the original text. This applies to rows not
    sampled by `percent`, to null or empty texts, and to texts that already contain a sentinel.

    Long texts are not truncated, so a task holds a few copies of the longest in memory. Duplicate
    rows are preserved, rows with the same id get the same random draws, and a null id is hashed as
    the empty string. Extra columns are ignored, and empty input gives empty output.
    """
    seed_key = F.concat(
        F.lit(f"{settings.seed}:"), F.expr("coalesce(string(doc_id), '')")
    )
    df = docs.select(
        "doc_id", text_or_empty().alias("text"), F.sha2(seed_key, 256).alias("draws")
    )
    df = df.withColumns(
        {
            "n": _count_units(settings.unit).cast("bigint"),
            "form": _choose_form(settings),
        }
    )
    split_points = [_random_draw(index) % (F.col("n") + 1) for index in (0, 1)]
    part_ends = {
        "prefix_end": F.least(*split_points),
        "middle_end": F.greatest(*split_points),
    }
    df = df.withColumns(
        {
            name: _prefix_byte_length(end, settings.unit)
            for name, end in part_ends.items()
        }
    )

    buffers = F.col("text"), F.lit("".join(settings.sentinels))
    text_piece, sentinels_piece = (
        full_buffer_piece(*indexed_buffer) for indexed_buffer in enumerate(buffers)
    )
    sentinel_ends = accumulate(
        len(sentinel.encode()) for sentinel in settings.sentinels[:-1]
    )
    parts = split_piece(text_piece, [F.col(name) for name in part_ends])
    pieces = list(
        chain(
            *zip(
                split_piece(sentinels_piece, [F.lit(end) for end in sentinel_ends]),
                parts,
            )
        )
    )
    df = df.withColumn(
        "pieces",
        _select_pieces_by_form(lambda order: permute_pieces(pieces, order), text_piece),
    )

    table = PieceTable(buffers, F.col("pieces"))
    is_fim = F.col("form") != PLAIN
    prefix_chars, middle_chars = (
        F.length(table.text_of(part)).cast("bigint") for part in parts[:2]
    )
    return df.select(
        "doc_id",
        "n",
        "form",
        F.when(is_fim, prefix_chars).alias("prefix_chars"),
        F.when(is_fim, middle_chars).alias("middle_chars"),
        table.text().alias("output"),
        table.sha256().alias("output_sha256"),
    )


def restore_texts(
    examples: DataFrame, settings: InfillingSettings = InfillingSettings()
) -> DataFrame:
    """Add the ``restored`` text and its ``restored_sha256``, using only ``output`` and ``form``.

    A null output is treated as empty, and a null or unknown form as plain. All input rows and
    columns are preserved, except that existing columns with the two new names are overwritten.
    """
    output = F.coalesce("output", F.lit(""))
    output_piece, boundaries = full_buffer_piece(0, output), []
    for sentinel in settings.sentinels:
        start = F.octet_length(F.substring_index(output, sentinel, 1))
        boundaries += [start, start + len(sentinel.encode())]

    def restore_piece_order(offsets: Column) -> Column:
        pieces = split_piece(
            output_piece, [offsets[index] for index in range(1, len(boundaries))]
        )
        return _select_pieces_by_form(
            lambda order: permute_pieces(pieces, invert_permutation(order))[1::2],
            output_piece,
        )

    table = PieceTable(
        [output], let(F.sort_array(F.array(*boundaries)), restore_piece_order)
    )
    return examples.withColumns(
        {"restored": table.text(), "restored_sha256": table.sha256()}
    )


def _random_draw(index: int) -> Column:
    """Parse the group of eight hex digits at `index` in the ``draws`` hash as an integer."""
    return F.expr(f"bigint(conv(substr(draws, {8 * index + 1}, 8), 16, 10))")


def _choose_form(settings: InfillingSettings) -> Column:
    is_plain = (F.col("text") == "") | (_random_draw(2) % 100 >= settings.percent)
    for sentinel in settings.sentinels:
        is_plain |= F.col("text").contains(sentinel)
    return (
        F.when(is_plain, PLAIN)
        .when(_random_draw(3) % 100 < settings.spm_percent, SPM)
        .otherwise(PSM)
    )


def _count_units(unit: str) -> Column:
    if unit == "character":
        return F.length("text")
    line_feeds = F.expr(r"octet_length(text) - octet_length(replace(text, '\n'))")
    return line_feeds + F.expr(r"int(text != '' AND NOT endswith(text, '\n'))")


def _prefix_byte_length(num_units: Column, unit: str) -> Column:
    """Return the byte length of the first `num_units` lines or characters of the text."""
    if unit == "character":
        return F.octet_length(F.left("text", num_units.cast("int")))
    unterminated_prefix = F.call_function(
        "substring_index", "text", F.lit("\n"), num_units.cast("int")
    )
    return F.least(
        F.octet_length(unterminated_prefix) + (num_units > 0).cast("int"),
        F.octet_length("text"),
    )


def _select_pieces_by_form(
    reorder: Callable[[Sequence[int]], Sequence[Column]], plain_piece: Column
) -> Column:
    """Return the pieces from `reorder` for the row's ``form``, falling back to `plain_piece`."""
    cases = [
        F.when(F.col("form") == form, F.array(*reorder(_PIECE_ORDERS[form])))
        for form in _PIECE_ORDERS
    ]
    return F.coalesce(*cases, F.array(plain_piece))
