"""Piece tables as columns: a text is an array of descriptors over buffers that never change.

A descriptor, or *piece*, names a ``buffer`` by its number, and the ``start`` and ``size`` of a run
of its UTF-8 bytes. Cutting and rearranging touch only descriptors. Bytes are read when a table is
rendered or hashed, and hashing never puts the text together.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from itertools import islice, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


class PieceTable(NamedTuple):
    """Strings as `buffers`, and the array of `pieces` that makes a text of them. None is null."""

    buffers: Sequence[Column]
    pieces: Column

    def text_of(self, piece: Column) -> Column:
        """Return the text of one piece."""
        buffer = F.elt(piece["buffer"] + 1, *self.buffers).cast("binary")
        return F.substring(buffer, piece["start"] + 1, piece["size"]).cast("string")

    def text(self) -> Column:
        """Return the whole text."""
        return F.array_join(
            F.transform(self.pieces, lambda piece: self.text_of(piece)), ""
        )

    def sha256(self) -> Column:
        """Return the hexadecimal SHA-256 of the text, fed to the hash piece by piece."""
        buffers = [buffer.cast("binary") for buffer in self.buffers]
        return F.arrow_udf(_streaming_sha256, "string")(self.pieces, *buffers)


def full_buffer_piece(buffer: int, content: Column) -> Column:
    """Return the piece that covers the `content` of the buffer with that number."""
    return _make_piece(F.lit(buffer), F.lit(0), F.octet_length(content))


def split_piece(piece: Column, offsets: Sequence[Column]) -> list[Column]:
    """Split a piece at rising `offsets`, in bytes from its start."""
    edges = pairwise([F.lit(0), *offsets, piece["size"]])
    return [
        _make_piece(piece["buffer"], piece["start"] + start, end - start)
        for start, end in edges
    ]


def permute_pieces(pieces: Sequence[Column], order: Sequence[int]) -> list[Column]:
    """Put the pieces of these numbers one after another."""
    return [pieces[number] for number in order]


def invert_permutation(order: Sequence[int]) -> list[int]:
    """Return the order that undoes `order`."""
    return sorted(range(len(order)), key=order.__getitem__)


def _make_piece(buffer: Column, start: Column, size: Column) -> Column:
    return F.struct(buffer.alias("buffer"), start.alias("start"), size.alias("size"))


def _streaming_sha256(tables: pa.Array, *buffers: pa.Array) -> pa.Array:
    pieces = zip(*(field.to_pylist() for field in tables.flatten().flatten()))
    digests = []
    for count, *contents in zip(tables.value_lengths().to_pylist(), *buffers):
        views = [memoryview(content.as_buffer()) for content in contents]
        digest = sha256()
        for buffer, start, size in islice(pieces, count):
            digest.update(views[buffer][start : start + size])
        digests.append(digest.hexdigest())
    return pa.array(digests, pa.string())
