"""Words of whole texts as 64-bit hashes, computed on the bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_RNG = np.random.Generator(np.random.PCG64(20260301))
#: One random value per byte, and an odd base with its inverse modulo 2^64.
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes of words between white space, and of words of letters and digits; bytes of
#: non-ASCII characters belong to both.
VISIBLE = ~_SPACE
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def batches(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of whole texts of about ``size`` bytes with the position of the first; null is empty.

    Only one run at a time is taken out of the Arrow column.
    """
    first, rest, n = 0, [], 0
    for i, text in enumerate(texts.cast(pa.binary())):
        rest.append(text.as_py() or b"")
        n += len(rest[-1])
        if n >= size:
            yield first, rest
            first, rest, n = i + 1, [], 0
    if rest:
        yield first, rest


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, after telling its session to hand rows to Python about 8 MB at a time.

    Executors hold each batch several times over, in the JVM and in Python, so Spark's usual 64 MB
    would cost them hundreds of megabytes a core.
    """
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    return texts


class Words:
    """The words of a run of texts: ``hashes`` in order, and ``bounds``, where text i has the
    words from ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: list[bytes], kind: np.ndarray) -> None:
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        inside = kind[self.data]
        edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0)))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.offsets = np.concatenate(([0], np.cumsum([len(x) + 1 for x in texts])))
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.inside = inside

    @property
    def hashes(self) -> np.ndarray:
        power = np.full(len(self.data) + 1, _BASE)
        back = np.full(len(self.data) + 1, _INVERSE)
        power[0] = back[0] = 1
        np.cumprod(power, out=power)
        np.cumprod(back, out=back)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE[self.data] * power[:-1], out=total[1:])
        lengths = (self.ends - self.starts).astype(np.uint64)
        return mix((total[self.ends] - total[self.starts]) * back[self.starts] + lengths)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` values; empty where there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i:i + n]
    return mix(out)
