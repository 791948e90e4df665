"""Pairwise intersection sizes between two bounded collections of sets."""

from typing import NamedTuple

import numpy as np

from lakesluice.llm.support.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

_CELLS_PER_BATCH = 1 << 21


class _Postings(NamedTuple):
    """Inverted index: ``sets[offsets[e]:offsets[e + 1]]`` are the sets containing element ``e``."""

    sets: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    size: int

    def holders(self, elements: np.ndarray) -> np.ndarray:
        return self.sets[concat_ranges(self.offsets[elements], self.lengths[elements])]

    def matrix(self, elements: np.ndarray) -> np.ndarray:
        incidence = np.zeros((len(elements), self.size), np.float32)
        incidence[
            parent_indices(lengths_to_offsets(self.lengths[elements])),
            self.holders(elements),
        ] = 1
        return incidence


def compute_overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return intersection sizes, scanning short posting lists and using faster matmul for long ones."""
    elements, element_ids = np.unique(
        np.concatenate([*left, *right]), return_inverse=True
    )
    left_end = sum(map(len, left))
    a = _build_inverted_index(left, element_ids[:left_end], len(elements))
    b = _build_inverted_index(right, element_ids[left_end:], len(elements))
    pair_counts = a.lengths * b.lengths
    is_frequent = pair_counts > a.size * b.size / 256 + (a.size + b.size) / 16
    frequent_ids = np.flatnonzero(is_frequent)
    rare_ids = np.flatnonzero(~is_frequent & (pair_counts > 0))

    overlaps = np.zeros((a.size, b.size), np.int64)
    for batch in _split_into_batches(
        frequent_ids, np.full(len(frequent_ids), a.size + b.size)
    ):
        overlaps += (a.matrix(batch).T @ b.matrix(batch)).astype(np.int64)
    for batch in _split_into_batches(rare_ids, pair_counts[rare_ids]):
        repeated_ids = np.repeat(batch, a.lengths[batch])
        rows = np.repeat(a.holders(batch), b.lengths[repeated_ids])
        np.add.at(overlaps.reshape(-1), rows * b.size + b.holders(repeated_ids), 1)
    return overlaps


def _build_inverted_index(
    sets: list[np.ndarray], elements: np.ndarray, num_elements: int
) -> _Postings:
    lengths = np.bincount(elements, minlength=num_elements)
    set_ids = parent_indices(lengths_to_offsets([len(s) for s in sets]))[
        np.argsort(elements)
    ]
    return _Postings(set_ids, lengths_to_offsets(lengths), lengths, len(sets))


def _split_into_batches(
    elements: np.ndarray, cell_counts: np.ndarray
) -> list[np.ndarray]:
    batch_ids = np.cumsum(cell_counts) // _CELLS_PER_BATCH
    return (
        np.split(elements, np.flatnonzero(np.diff(batch_ids)) + 1)
        if len(elements)
        else []
    )
