"""What several text operators share: size-checked broadcasts, words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a narrow table (a key and a few numbers) that may be broadcast: about 20 MB.
BROADCAST_ROWS = 500_000

# Bytes that end a word: the space and the six control characters from tab to carriage return.
SPACES = b"\t\n\x0b\x0c\r "

# Maps A-Z to a-z and leaves every other byte, so UTF-8 stays whole.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The check stops counting just past the bound. Pass a checkpointed table,
    as it is read twice.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def encoded(texts) -> Iterator[bytes]:
    """UTF-8 bytes of each text of a pandas series; a null counts as empty."""
    for text in texts:
        yield text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def word_starts(words: list[bytes]) -> np.ndarray:
    """Start of each word in the space-joined sequence, and one past its end plus one."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.concatenate(([0], np.cumsum(lengths + 1)))
