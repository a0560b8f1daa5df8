"""Bit-sliced Hamming distance search that compares a 64-bit fingerprint with 64 others at once.

Fingerprints are stored as bit planes: one word holds the same bit of 64 fingerprints, one per lane.
The distance counters are also bit-sliced, with one word per binary digit, so differences are summed
by a chain of carry-save adders without ever extracting an individual distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from threadtrace.llm.blocks import expand_ranges, split_by_size

LANES = 64

_ALL_LANES_MASK = ~np.uint64(0)
_BLOCKS_PER_BATCH = 1 << 14


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    raw_bytes = np.ascontiguousarray(words, "<u8").view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words; the inverse of ``unpack_bits``."""
    return np.packbits(bits.ravel(), bitorder="little").view("<u8")


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Return bit planes: ``planes[bit, block]`` holds that bit of the block's 64 fingerprints."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return pack_bits(unpack_bits(padded).T).reshape(64, -1)


def find_pairs_within_radius(
    fingerprints: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    radius: int,
    bits: Sequence[int] = range(64),
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (i, j) with ``starts[i] <= j < stops[i]`` that differ in at most ``radius`` bits.

    Only the positions in ``bits`` are compared; omit those already known to match.
    """
    planes = to_bit_planes(fingerprints)
    probes = np.flatnonzero(starts < stops)
    first_block = starts[probes] // LANES
    end_block = (stops[probes] - 1) // LANES + 1
    for batch in split_by_size(end_block - first_block, _BLOCKS_PER_BATCH):
        probe, block = expand_ranges(first_block[batch], end_block[batch])
        probe = probes[batch][probe]
        lane_masks = _lane_mask_from(starts[probe], block) & ~_lane_mask_from(
            stops[probe], block
        )
        match_indices, match_masks = _match_within_radius(
            fingerprints[probe], planes, block, lane_masks, radius, bits
        )
        row, lane = np.nonzero(unpack_bits(match_masks))
        yield probe[match_indices][row], block[match_indices][row] * LANES + lane


def _lane_mask_from(index: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Return a mask of the lanes in ``block`` that hold fingerprints at or after ``index``."""
    lane = index - block * LANES
    return np.where(
        lane < LANES,
        _ALL_LANES_MASK << lane.clip(0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _match_within_radius(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
    bits: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of (probe, block) pairs with matches within the radius.

    The counters are initialized to overflow exactly when a distance exceeds the radius. A block is
    pruned as soon as all of its lanes have overflowed.
    """
    width = max(radius.bit_length(), 1)
    initial_count = (1 << width) - 1 - radius
    counter_planes = [
        np.full(len(probes), _ALL_LANES_MASK * np.uint64(initial_count >> n & 1))
        for n in range(width)
    ]
    indices = np.arange(len(probes))
    for offset in range(0, len(bits), 2):
        differences = [
            planes[bit][blocks]
            ^ (probes >> np.uint64(bit) & np.uint64(1)) * _ALL_LANES_MASK
            for bit in bits[offset : offset + 2]
        ]
        counter_planes[0], carry = _carry_save_add(counter_planes[0], *differences)
        for n in range(1, width):
            counter_planes[n], carry = _carry_save_add(counter_planes[n], carry)
        lane_masks = lane_masks & ~carry
        active = lane_masks != 0
        if not active.all():
            indices, probes, blocks, lane_masks = (
                indices[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counter_planes = [plane[active] for plane in counter_planes]
            if not len(indices):
                break
    return indices, lane_masks


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray | np.uint64 = np.uint64(0)
) -> tuple[np.ndarray, np.ndarray]:
    """Add up to three bits in each lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)
