"""BagMinHash signatures of weighted shingle sets, for batches of texts in numpy.

A text is the multiset of its five-word shingles.  For every shingle there is
one fixed random point process over (arrival time, weight, register).  A text
takes the points that lie below its own count of the shingle; each register
keeps the earliest arrival.  Two texts agree in a register with a probability
equal to their weighted Jaccard similarity.

The weights are discretised into the bands [0,1), [1,2), [2,4), [4,8), ... with
one Poisson process each, so that a shingle repeated n times costs log n
processes.  A text stops drawing once all of its registers are known.
"""

from __future__ import annotations

import numpy as np

from sluice.llm.benchmark_overlap import words_of

SHINGLE_WORDS = 5
REGISTERS = 128
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = GOLDEN * np.arange(3, 3 + 2 * SHINGLE_WORDS, 2, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """The finaliser of splitmix64: every input bit changes half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53


def word_hashes(words: list[bytes]) -> np.ndarray:
    content = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    powers = np.multiply.accumulate(np.full(int((ends - starts).max()), GOLDEN))
    return mixed(np.add.reduceat(content * powers[np.arange(len(content)) - np.repeat(starts, ends - starts)], starts))


def shingle_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the text, shingle hash and count, sorted by text, for each distinct shingle of each text.

    A text of one to four words has one shingle; one without words has none.
    """
    words = [words_of(text.lower().encode()) for text in texts]
    sizes = np.array([len(own) for own in words], np.int64)
    if not sizes.sum():
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = np.concatenate([word_hashes([word for own in words for word in own]), np.zeros(SHINGLE_WORDS, np.uint64)])
    text = np.repeat(np.arange(len(texts)), sizes)
    past = np.cumsum(sizes)[text]
    at = np.arange(len(text))
    shingles = np.zeros(len(text), np.uint64)
    for j, multiplier in enumerate(MULTIPLIERS):
        shingles += np.where(at + j < past, hashes[at + j] * multiplier, np.uint64(0))
    whole = (at + SHINGLE_WORDS <= past) | (at == past - sizes[text])
    text, shingles = text[whole], mixed(shingles[whole])
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])]))
    return text[new], shingles[new], np.diff(np.concatenate([new, [len(text)]]))


def signatures(n_texts: int, text: np.ndarray, shingles: np.ndarray, counts: np.ndarray,
               registers: int = REGISTERS) -> np.ndarray:
    """One row of arrival times for each text; infinite for texts without shingles."""
    found = np.full((n_texts, registers), np.inf)
    if not len(text):
        return found
    weights = np.bincount(text, counts, n_texts)
    known = weights == 0
    horizon = registers * (np.log(registers) + 4) / np.maximum(weights, 1)

    bands = np.ceil(np.log2(counts)).astype(np.int64) + 1
    source = np.repeat(np.arange(len(text)), bands)
    band = np.arange(len(source)) - np.repeat(np.cumsum(bands) - bands, bands)
    low = np.where(band > 0, 2.0 ** (band - 1), 0.0)
    width = np.maximum(low, 1.0)
    text, count = text[source], counts[source]
    state = mixed(shingles[source] + band.astype(np.uint64) * GOLDEN)
    arrival = -np.log(uniform(state)) / width

    active = np.arange(len(text))
    while len(active):
        due = active[arrival[active] <= horizon[text[active]]]
        while len(due):
            draw = mixed(state[due] ^ GOLDEN)
            below = low[due] + width[due] * uniform(mixed(draw + GOLDEN)) <= count[due]
            hit = due[below]
            np.minimum.at(found.reshape(-1), text[hit] * registers + (draw[below] % np.uint64(registers)).astype(np.int64),
                          arrival[hit])
            state[due] = mixed(state[due] + GOLDEN)
            arrival[due] -= np.log(uniform(state[due])) / width[due]
            due = due[arrival[due] <= horizon[text[due]]]
        known |= np.isfinite(found).all(axis=1)
        horizon *= 2
        active = active[~known[text[active]]]
    return found


def numbered(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A set with one hash for the first, second, ... occurrence of each shingle.

    The plain Jaccard similarity of two such sets is the weighted one of the multisets.
    """
    occurrence = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mixed(np.repeat(shingles, counts) + occurrence.astype(np.uint64) * GOLDEN).view(np.int64)
