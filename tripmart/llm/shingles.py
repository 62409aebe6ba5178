"""Word shingles of texts as sets of numbers."""

from __future__ import annotations

import numpy as np

from tripmart.llm.decontamination import mixed, word_symbols

SHINGLE_WORDS = 5
# All bytes but white space make words; case and punctuation count. In scripts without spaces each character is a word.
VISIBLE_BYTES = np.arange(1, 257, dtype=np.uint64)
VISIBLE_BYTES[[9, 10, 11, 12, 13, 32]] = 0


def shingle_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of five words, and where each text's hashes start; a text with fewer words has one run of all."""
    words, begins = word_symbols(data, starts, VISIBLE_BYTES)
    counts = np.diff(begins)
    runs = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    out = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(begins[:-1] - out[:-1], runs) + np.arange(out[-1])
    last = np.repeat(begins[1:], runs)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    hashed = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        hashed = mixed(hashed * np.uint64(31) + np.where(at + k < last, padded[at + k], np.uint64(0)) + np.uint64(k + 1))
    return hashed, out
