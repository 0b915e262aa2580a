"""Words of a text as 64-bit hashes, many texts at a time, in numpy.

A word is a run of bytes other than space and the five control characters from
tab to carriage return; only the letters A to Z are folded to lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paylens.session import ensure_checkpoint_dir, ship_by_value

ship_by_value(__name__)

#: Regular expression of the characters between words, for Spark and Python alike.
SPACES = r"[\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_CHUNK = 1 << 18


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, so that a lost executor costs
    no earlier stage and later steps read the stored rows."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection on unsigned 64-bit values)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def column_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each value of a string column; null gives empty bytes."""
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


class WordHasher:
    """Hashes words of byte strings; keeps its tables of powers between calls."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            n = max(n, 2 * _CHUNK)
            steps = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
            for s in steps:
                s[0] = 1
            self.powers, self.inverses = (np.cumprod(s) for s in steps)

    def _block(self, block: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start offset and hash of each word of one block."""
        a = np.frombuffer(block.lower(), np.uint8)
        self._grow(len(a) + 1)
        word = np.zeros(len(a) + 2, np.int8)
        word[1:-1] = (a != 32) & (a - np.uint8(9) > 4)
        edges = np.flatnonzero(word[1:] != word[:-1])
        start, end = edges[::2], edges[1::2]
        total = np.zeros(len(a) + 1, np.uint64)
        np.cumsum((a.astype(np.uint64) + np.uint64(1)) * self.powers[: len(a)], out=total[1:])
        return start, mix((total[end] - total[start]) * self.inverses[start])

    def texts(self, texts: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield (first text, past last text, word hashes, words of each text) for
        consecutive groups of texts of about 256 KB."""
        at = 0
        while at < len(texts):
            to, size = at, 0
            while to < len(texts) and (to == at or size + len(texts[to]) < _CHUNK):
                size += len(texts[to]) + 1
                to += 1
            if to == at + 1:
                h = self.long_text(texts[at])
                yield at, to, h, np.array([len(h)])
            else:
                start, h = self._block(b"\n".join(texts[at:to]))
                ends = np.cumsum([len(t) + 1 for t in texts[at:to]])
                yield at, to, h, np.diff(np.searchsorted(start, ends), prepend=0)
            at = to

    def long_text(self, text: bytes) -> np.ndarray:
        """Word hashes of one text of any length, hashed in blocks cut between words."""
        parts, at = [], 0
        while at < len(text):
            to = at + _CHUNK
            while to < len(text) and text[to] not in b" \t\n\v\f\r":
                to += 1
            parts.append(self._block(text[at:to])[1])
            at = to
        return np.concatenate(parts) if parts else np.empty(0, np.uint64)
