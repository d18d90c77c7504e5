"""Find word pairs at edit distance 1 within blocks of words.

A substitution changes a word's letter-count vector by a squared distance of 2, and an insertion by
1. Gram matrices of the counts give these distances one tile of pairs at a time, and only candidate
pairs within a squared distance of 2 are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

MAX_SQUARED_DISTANCE = 2
TILE_ROWS = 256
TILE_COLUMNS = 2048

# Letters share columns beyond _LETTER_COLUMNS, and counts are capped at _MAX_COUNT, which keeps
# float32 products exact. Neither can push a pair at edit distance 1 over the distance threshold.
_LETTER_COLUMNS = 64
_MAX_COUNT = 255
_COMPARISONS_PER_STEP = 1 << 20


class EncodedWords(NamedTuple):
    """Words concatenated into one code point array, indexed by `starts` and `lengths`."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: Sequence[str]) -> EncodedWords:
        """Encode `words` as code points."""
        lengths = np.fromiter(map(len, words), np.intp, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        return cls(codes, np.cumsum(lengths) - lengths, lengths)

    def letter_counts(self) -> np.ndarray:
        """Return the letter-count matrix, indexed by [word, letter]."""
        column = np.unique(self.codes, return_inverse=True)[1] % _LETTER_COLUMNS
        flat_index = (
            np.arange(len(self.lengths)).repeat(self.lengths) * _LETTER_COLUMNS + column
        )
        counts = np.bincount(flat_index, minlength=len(self.lengths) * _LETTER_COLUMNS)
        return np.minimum(counts, _MAX_COUNT, dtype=np.float32).reshape(
            -1, _LETTER_COLUMNS
        )

    def edit_places(self, shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
        """Return the first mismatch position of each word pair, or -1 if its edit distance is not 1.

        Each `longer` word must have as many code points as its `shorter` word, or one more.
        """
        limit = self.lengths[shorter]
        ends = self.starts + self.lengths - 1
        prefix_len = self._common_run(
            self.starts[shorter], self.starts[longer], limit, step=1
        )
        suffix_len = self._common_run(
            ends[shorter], ends[longer], limit - prefix_len, step=-1
        )
        return np.where(
            prefix_len + suffix_len == self.lengths[longer] - 1, prefix_len, -1
        )

    def _common_run(
        self, one: np.ndarray, other: np.ndarray, limit: np.ndarray, step: int
    ) -> np.ndarray:
        """Count consecutive matching code points from two positions, doubling the stride each pass."""
        run_len = np.zeros(len(one), np.intp)
        active = np.flatnonzero(limit > 0)
        stride = 2
        while len(active):
            stride = min(2 * stride, _COMPARISONS_PER_STEP // len(active) + 1)
            offsets = step * np.minimum(
                run_len[active, None] + np.arange(stride), limit[active, None] - 1
            )
            is_equal = (
                self.codes[one[active, None] + offsets]
                == self.codes[other[active, None] + offsets]
            )
            num_matched = np.where(
                is_equal.all(axis=1), stride, is_equal.argmin(axis=1)
            )
            run_len[active] = np.minimum(run_len[active] + num_matched, limit[active])
            active = active[(num_matched == stride) & (run_len[active] < limit[active])]
        return run_len


def iter_candidate_pairs(
    counts: np.ndarray, block: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the lower and higher row indices of the candidate pairs in each block, tile by tile.

    Rows must be sorted by `block`. Tiles follow the diagonal, so small blocks share a matrix product.
    """
    squared_norms = np.vecdot(counts, counts)
    for row_start in range(0, len(counts), TILE_ROWS):
        rows = slice(row_start, row_start + TILE_ROWS)
        block_end = np.searchsorted(block, block[rows][-1], "right")
        for column_start in range(row_start, block_end, TILE_COLUMNS):
            columns = slice(column_start, min(column_start + TILE_COLUMNS, block_end))
            distances = (
                squared_norms[rows, None]
                + squared_norms[columns]
                - 2 * counts[rows] @ counts[columns].T
            )
            row, column = np.nonzero(distances <= MAX_SQUARED_DISTANCE)
            row = row + row_start
            column = column + column_start
            is_candidate = (row < column) & (block[row] == block[column])
            yield row[is_candidate], column[is_candidate]
