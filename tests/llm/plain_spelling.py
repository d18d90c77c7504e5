"""Brute-force reference implementation of spelling variants, independent of the library."""

from __future__ import annotations

from collections.abc import Mapping


def reference_spelling_variants(
    word_counts: Mapping[str, int], dominance_ratio: int
) -> list[tuple]:
    """Return a (word, form, root, n, n_near, form_n) tuple for every word, sorted by word."""
    alphabet = ["", *set("".join(word_counts))]
    neighbors = {}
    forms = {}
    for word, count in word_counts.items():
        edits = {
            word[:i] + letter + word[i + num_replaced :]
            for i in range(len(word) + 1)
            for letter in alphabet
            for num_replaced in (0, 1)
        }
        neighbors[word] = sorted(edit for edit in edits - {word} if edit in word_counts)
        best = max(neighbors[word], key=word_counts.get, default=None)
        forms[word] = (
            best
            if best is not None and word_counts[best] >= dominance_ratio * count
            else None
        )

    def find_root(word: str) -> str:
        return word if forms[word] is None else find_root(forms[word])

    return sorted(
        (
            word,
            forms[word],
            find_root(word),
            count,
            len(neighbors[word]),
            word_counts.get(forms[word]),
        )
        for word, count in word_counts.items()
    )
