"""Content-defined chunking that places identical windows in fragments with the same anchor.

A window is a fixed-length byte substring. Its anchor is its minimizer: the minimum hash over its
shorter substrings. Adjacent windows usually share an anchor, and a fragment is a run of such
windows. Boundaries depend only on content, so copies of a passage are split the same way.
"""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from airtally.llm.arrays import (
    RaggedArray,
    mixed,
    to_list_array,
    split_spans,
    to_struct_array,
)

FRAGMENTS_TYPE = (
    "array<struct<start: int, windows: int, anchor: bigint, digest: bigint>>"
)

_WINDOWS_PER_BATCH = 1 << 15
_BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64))


def cut_into_fragments(texts: RaggedArray, window: int, anchor_bytes: int) -> pa.Array:
    """Split each text into fragments with a start offset, window count, anchor and content hash."""
    anchor_starts, anchors = _find_fragment_starts(texts, window, anchor_bytes)
    text_starts = texts.offsets[:-1]
    text_stops = np.maximum(texts.offsets[1:] - window + 1, text_starts)
    boundaries = np.unique(np.concatenate([anchor_starts, text_starts, text_stops]))
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    in_bounds = starts < text_stops[np.searchsorted(text_starts, starts, "right") - 1]
    starts, sizes, _ = split_spans(starts[in_bounds], sizes[in_bounds], window)

    content = texts.values.tobytes()
    spans = zip(starts.tolist(), (starts + sizes + window - 1).tolist())
    digests = np.array(
        [xxh3_64_intdigest(content[start:end]) for start, end in spans], np.uint64
    )
    offsets = np.searchsorted(starts, texts.offsets)
    fragments = to_struct_array(
        start=(starts - np.repeat(text_starts, np.diff(offsets))).astype(np.int32),
        windows=sizes.astype(np.int32),
        anchor=anchors[np.searchsorted(anchor_starts, starts, "right") - 1].view(
            np.int64
        ),
        digest=digests.view(np.int64),
    )
    return to_list_array(fragments, offsets)


def _find_fragment_starts(
    texts: RaggedArray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and anchors of the windows that start a fragment.

    A fragment starts where the text or anchor changes, and at the first window where that anchor
    recurs. The latter ensures that a self-repeating passage also produces a duplicate anchor.
    """

    def keep_first_two_per_run(positions: np.ndarray, anchors: np.ndarray) -> tuple:
        positions, first_idx = np.unique(positions, return_index=True)
        anchors = anchors[first_idx]
        rows = np.searchsorted(texts.offsets, positions, "right")
        continues_run = (anchors[1:] == anchors[:-1]) & (rows[1:] == rows[:-1])
        keep_mask = np.ones(len(positions), bool)
        keep_mask[2:] = ~(continues_run[1:] & continues_run[:-1])
        return positions[keep_mask], anchors[keep_mask]

    is_text_start = np.zeros(len(texts.values) + 1, bool)
    is_text_start[texts.offsets] = True
    results = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    for offset in range(0, len(texts.values) - window + 1, _WINDOWS_PER_BATCH):
        batch = texts.values[offset : offset + _WINDOWS_PER_BATCH + window]
        hashes = _rolling_hashes(batch, anchor_bytes)
        anchors = _sliding_minima(hashes, window - anchor_bytes + 1)
        is_start = is_text_start[offset:][: len(anchors)] | (
            anchors == hashes[window - anchor_bytes :]
        )
        is_start[1:] |= anchors[1:] != anchors[:-1]
        results.append(
            keep_first_two_per_run(np.flatnonzero(is_start) + offset, anchors[is_start])
        )
    return keep_first_two_per_run(*map(np.concatenate, zip(*results)))


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every `width`-byte window. Each step combines two hashes, up to doubling their span."""
    hashes, span = _BYTE_HASHES.take(data), 1
    while span < width:
        shift = min(span, width - span)
        hashes = (
            hashes[:-shift] * (_BYTE_HASHES[span % 256] | np.uint64(1)) + hashes[shift:]
        )
        span += shift
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        shift = min(span, width - span)
        values = np.minimum(values[:-shift], values[shift:])
        span += shift
    return values
