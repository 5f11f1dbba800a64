"""Longest previous factors (LPF) for selected suffixes of a text (Crochemore and Ilie, 2008).

Among the suffixes that start before a given suffix, the longest common prefix (LCP) is found at the
nearest one on either side in the suffix array: its previous or next smaller value (PSV or NSV).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

_SUFFIXES_PER_BATCH = 2048


def longest_previous_factors(
    text: np.ndarray, positions: np.ndarray, min_length: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the longest earlier match for each suffix in `positions`, which must be ascending.

    Returns the match lengths and their sources as indexes into `positions`. Suffixes are compared
    on their first `depth` bytes, with the text zero-padded. A match shorter than `min_length` has
    length 0 and an undefined source.
    """
    suffix_array, lcp = _build_suffix_array(text, positions, depth)
    lcp[lcp < min_length] = 0
    psv, psv_lcp = _find_previous_smaller(suffix_array, lcp)
    nsv, nsv_lcp = _find_previous_smaller(suffix_array[::-1], np.append(0, lcp[:0:-1]))
    nsv, nsv_lcp = nsv[::-1], nsv_lcp[::-1]
    lengths, sources = np.empty((2, len(suffix_array)), np.int64)
    lengths[suffix_array] = np.maximum(psv_lcp, nsv_lcp)
    sources[suffix_array] = np.where(psv_lcp >= nsv_lcp, psv, nsv)
    return lengths, sources


def _build_suffix_array(
    text: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP length with its predecessor."""
    prefixes = sliding_window_view(np.append(text, np.zeros(depth, np.uint8)), depth)[
        positions
    ]
    arrow_prefixes = pa.Array.from_buffers(
        pa.binary(depth), len(prefixes), [None, pa.py_buffer(prefixes)]
    )
    suffix_array = pc.sort_indices(arrow_prefixes).to_numpy().astype(np.int64)
    lcp = np.zeros(len(suffix_array), np.int64)
    for start in range(0, len(suffix_array) - 1, _SUFFIXES_PER_BATCH):
        batch = prefixes[suffix_array[start : start + _SUFFIXES_PER_BATCH + 1]]
        mismatches = batch[1:] != batch[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        is_equal = ~mismatches[np.arange(len(mismatches)), first_mismatch]
        lcp[start + 1 : start + len(batch)] = np.where(is_equal, depth, first_mismatch)
    return suffix_array, lcp


def _find_previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's previous smaller value and the minimum `lcp` between the two.

    Uses vectorized pointer jumping: an entry that points to a larger one copies that one's pointer.
    """
    pointers = np.arange(len(suffix_array)) - 1
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp)
    while len(
        active := active[
            (min_lcp[active] > 0)
            & (suffix_array[pointers[active]] > suffix_array[active])
        ]
    ):
        skipped = pointers[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        pointers[active] = pointers[skipped]
    return suffix_array[pointers], min_lcp
