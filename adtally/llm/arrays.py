"""Small NumPy helpers for the work inside one task."""

from __future__ import annotations

import numpy as np
from numpy.typing import ArrayLike


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it, and so begins a run of equal rows."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def duplicate_mask(ordered: np.ndarray) -> np.ndarray:
    """Whether each value of a sorted array occurs more than once."""
    starts = run_start_mask(ordered)
    return ~(starts & np.roll(starts, -1))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after another."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )


def merge_spans(starts: ArrayLike, ends: ArrayLike) -> list[tuple[int, int]]:
    """The maximal runs that some half-open spans cover, in order. Spans that touch form one run."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return list(zip(starts[opens].tolist(), ends[np.roll(opens, -1)].tolist()))


def split_around_spans(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    """The parts of ``text`` before, between and after ordered, disjoint spans."""
    edges = [0, *[edge for span in spans for edge in span], len(text)]
    return [text[start:end] for start, end in zip(edges[::2], edges[1::2])]
