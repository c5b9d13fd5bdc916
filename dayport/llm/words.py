"""The words of many texts at once, as numpy arrays.

Words are runs of characters other than blank and tab to carriage return
(bytes 32 and 9 to 13), which is what ``bytes.split`` cuts at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are turned into arrays at once; a longer text comes alone.
CHUNK = 2 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: pa.Array, size: int = CHUNK) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``size`` bytes, each with the index of its first."""
    first, run, held = 0, [], 0
    for i, text in enumerate(texts.cast(pa.binary())):
        text = text.as_py() or b""
        if run and held + len(text) > size:
            yield first, run
            first, run, held = i, [], 0
        run.append(text)
        held += len(text)
    if run:
        yield first, run


class Words:
    """Where the words of some texts lie in ``raw``, and a hash of each.

    ``raw`` holds every text with single blanks between its words and a line
    feed at its end.
    """

    def __init__(self, texts: list[bytes]):
        self.raw = b"".join([b" ".join(t.split()) + b"\n" for t in texts])
        codes = np.frombuffer(self.raw, np.uint8)
        ends = np.flatnonzero((codes == 32) | (codes == 10))
        starts = np.concatenate([[0], ends[:-1] + 1])
        text = np.cumsum(codes[ends] == 10) - (codes[ends] == 10)
        real = ends > starts
        self.starts, self.ends, self.text = starts[real], ends[real], text[real]
        self.counts = np.bincount(self.text, minlength=len(texts))
        self.hashes = np.zeros(0, np.uint64)
        if len(self.starts):
            within = np.arange(len(codes), dtype=np.int32) - np.repeat(starts.astype(np.int32), ends - starts + 1)
            powers = np.full(int(within.max()) + 2, _ODD)
            powers[0] = 1
            np.multiply.accumulate(powers, out=powers)
            values = codes.astype(np.uint64) * powers[within]
            values[ends] = 0
            self.hashes = mixed(np.add.reduceat(values, self.starts) + (self.ends - self.starts).astype(np.uint64))

    def runs(self, n: int) -> np.ndarray:
        """A hash of the ``n`` words from each word on, without regard to where texts end."""
        length = max(0, len(self.hashes) - n + 1)
        total = np.zeros(length, np.uint64)
        for i in range(n):
            total = total * _ODD + self.hashes[i : i + length]
        return mixed(total)

    def whole(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each word on belong to one text."""
        length = max(0, len(self.text) - n + 1)
        return self.text[:length] == self.text[n - 1 :]
