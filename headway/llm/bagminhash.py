"""BagMinHash signatures: MinHash for multisets, where counts matter.

Every (element, weight shell) pair runs its own Poisson process.  Shells cover
the weights [0, 1), [1, 2), [2, 4), [4, 8) and so on, and a shell's process
fires at a rate equal to its width.  Each point has an arrival time, a weight
inside its shell and a signature slot; it counts for a text whose element
weighs more than the point's weight.  A slot keeps its earliest point, so two
texts agree in a slot with a probability equal to their weighted Jaccard
similarity.  Only points that arrive before all slots are expected to be
filled are made; texts with an empty slot go on with twice the time.
"""

from __future__ import annotations

import numpy as np

from headway.llm.textarrays import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLACK = 3.0


def counted(hashes: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct elements of each text, with the text's number and the element's count."""
    ordered = hashes.copy()
    for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
        ordered[a:b].sort()
    text = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))
    new = np.ones(len(ordered), bool)
    new[1:] = (ordered[1:] != ordered[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], ordered[at], np.diff(np.append(at, len(ordered)))


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0**-53


def _shells(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element, as many rows as shells below its count: its index and the shell's number."""
    n = np.where(counts > 1, np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64) + 1, 1)
    index = np.repeat(np.arange(len(counts)), n)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(n) - n, n)


def signatures(hashes: np.ndarray, ranges: np.ndarray, slots: int) -> np.ndarray:
    """One row of ``slots`` 64-bit point ids per text; a text without elements has zeros."""
    text, element, count = counted(hashes, ranges)
    out = np.zeros((len(ranges) - 1, slots), np.uint64)
    total = np.bincount(text, weights=count, minlength=len(out))
    horizon = slots * (np.log(slots) + _SLACK) / np.maximum(total, 1)
    while len(text):
        index, shell = _shells(count)
        owner, top = text[index], count[index]
        seed = mix(element[index] + shell.astype(np.uint64) * _STEP)
        low = np.where(shell > 0, 2.0 ** (shell - 1), 0.0)
        width = np.maximum(low, 1.0)
        time = np.zeros(len(seed))
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(seed):
            seed = mix(seed + _STEP)
            time = time - np.log(_uniform(seed)) / width
            live = np.flatnonzero(time <= horizon[owner])
            seed, time, owner, top, low, width = (x[live] for x in (seed, time, owner, top, low, width))
            place = mix(seed ^ _STEP)
            ours = low + width * _uniform(place) <= top
            slot = (mix(place) % np.uint64(slots)).astype(np.int64)
            found.append(((owner * slots + slot)[ours], time[ours], seed[ours]))
        cell, when, point = (np.concatenate(x) for x in zip(*found))
        first = np.full(out.size, np.inf)
        np.minimum.at(first, cell, when)
        hit = when == first[cell]
        out.ravel()[cell[hit]] = point[hit]
        unfilled = np.isinf(first).reshape(out.shape).any(axis=1)
        again = unfilled[text]
        text, element, count = text[again], element[again], count[again]
        horizon = horizon * 2
    return out


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """``bands`` 64-bit keys per text, each from an equal run of slots."""
    rows = signature.reshape(len(signature), bands, -1)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64) * _STEP, (len(rows), 1))
    for k in range(rows.shape[2]):
        keys = mix(keys + rows[:, :, k])
    return keys
