"""Half-open spans of positions."""

from __future__ import annotations

import numpy as np


def merge_spans(low: np.ndarray, high: np.ndarray) -> list[dict[str, int]]:
    """Join overlapping and touching half-open spans."""
    order = np.argsort(low, kind="stable")
    low, high = low[order], np.maximum.accumulate(high[order])
    new = np.append(True, low[1:] > high[:-1])
    ends = np.append(np.flatnonzero(new)[1:] - 1, len(low) - 1)
    return [{"first": int(a), "last": int(b)} for a, b in zip(low[new], high[ends])]
