"""Vectorized SuperMinHash signatures (Ertl, 2017) for batches of sets.

Each element generates its own permutation of the signature slots. The candidate value for the slot
at rank j is j plus a random fraction, and each slot keeps its minimum. Because an element's low
values go to different slots, signature agreement estimates Jaccard similarity with lower variance
than MinHash. Values increase with rank, so a set can exit early once no slot can be lowered.
"""

import numpy as np

from holdback.llm.batches import splitmix64

_ELEMENTS_PER_STEP = 2**16
# The low bits of each random draw select the next slot, and the high bits supply the fraction.
_CHOICE_BITS, _FRACTION_BITS = 24, 40


def compute_signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """Return one signature row of ``length`` values per array of distinct uint64 elements."""
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    signatures = np.full((len(sets), length), length << _FRACTION_BITS, np.uint64)
    for start in range(0, len(elements), _ELEMENTS_PER_STEP):
        batch = slice(start, start + _ELEMENTS_PER_STEP)
        _update_min_hashes(signatures, elements[batch], set_ids[batch])
    return signatures


def _update_min_hashes(
    signatures: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    length = signatures.shape[1]
    # Run one Fisher-Yates shuffle per element, advancing one position per rank.
    slots = np.tile(np.arange(length, dtype=np.min_scalar_type(length)), len(elements))
    slot_offsets = np.arange(len(elements)) * length
    signature_offsets = set_ids * length
    active_sets, sizes = np.unique(set_ids, return_counts=True)
    for rank, seed in enumerate(splitmix64(np.arange(1, length + 1, dtype=np.uint64))):
        draws = splitmix64(elements ^ seed)
        swap_offsets = (draws & (2**_CHOICE_BITS - 1)).view(np.int64) * (
            length - rank
        ) >> _CHOICE_BITS
        positions = slot_offsets + rank
        selected_slots = slots[positions + swap_offsets]
        slots[positions + swap_offsets] = slots[positions]
        candidates = draws >> _CHOICE_BITS | rank << _FRACTION_BITS
        np.minimum.at(
            signatures.reshape(-1), signature_offsets + selected_slots, candidates
        )

        is_active = signatures[active_sets].max(axis=1) >> _FRACTION_BITS > rank
        if not is_active.any():
            return
        if not is_active.all():
            element_mask = is_active.repeat(sizes)
            active_sets = active_sets[is_active]
            sizes = sizes[is_active]
            elements = elements[element_mask]
            slot_offsets = slot_offsets[element_mask]
            signature_offsets = signature_offsets[element_mask]
