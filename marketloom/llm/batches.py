"""Batching utilities that pass texts to NumPy in slices small enough for the CPU cache."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.llm.corpus import WHITESPACE_BYTES, text_or_empty

SLICE_BYTES = 256 * 1024
PIECE_BYTES = 1024 * 1024

_WHITESPACE_RE = re.compile(b"[%s]" % WHITESPACE_BYTES)


def slice_by_budget(
    values: pa.Array, lengths: pa.Array, budget: int
) -> Iterator[pa.Array]:
    """Split `values` into contiguous slices whose `lengths` sum to about `budget`.

    A slice may exceed the budget, but by less than the length of its last value.
    """
    sizes = np.asarray(lengths, np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // budget
    boundaries = [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(values)]
    return (values[start:end] for start, end in pairwise(boundaries))


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Split UTF-8 texts into small batches, so memory scales with one text, not the whole input."""
    return (
        batch.cast(pa.binary())
        for batch in slice_by_budget(texts, pc.binary_length(texts), SLICE_BYTES)
    )


def split_text_chunks(text: pa.Buffer) -> list[memoryview]:
    """Split a UTF-8 text into zero-copy chunks, before the next whitespace past `PIECE_BYTES`."""
    view, boundaries = memoryview(text), [0]
    while whitespace := _WHITESPACE_RE.search(view, boundaries[-1] + PIECE_BYTES):
        boundaries.append(whitespace.start())
    return [view[start:end] for start, end in pairwise([*boundaries, len(view)])]


def dispatch_by_length(
    texts: pa.Array, batch_fn: Callable, chunks_fn: Callable
) -> Iterator:
    """Yield the results of `batch_fn` on text batches and `chunks_fn` on a long text's chunks."""
    for batch in iter_text_batches(texts):
        # A text longer than SLICE_BYTES is always the last one in its batch.
        chunks = split_text_chunks(batch[-1].as_buffer()) if len(batch) else []
        if len(chunks) < 2:
            yield batch_fn(batch)
            continue
        if len(batch) > 1:
            yield batch_fn(batch[:-1])
        yield chunks_fn(chunks)


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating nulls as empty."""
    return text_or_empty().cast("binary")


def map_texts(
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunks_fn: Callable[[list[memoryview]], pa.Array] | None = None,
) -> Column:
    """Apply `batch_fn`, which returns one value per text, to batches of the ``text`` column.

    If given, `chunks_fn` is used instead for very long texts, and receives the text's chunks.
    """

    def apply(texts: pa.Array) -> pa.Array:
        if chunks_fn:
            return pa.concat_arrays(
                list(dispatch_by_length(texts, batch_fn, chunks_fn))
            )
        return pa.concat_arrays([batch_fn(batch) for batch in iter_text_batches(texts)])

    return F.arrow_udf(apply, result_type)(text_bytes())


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
