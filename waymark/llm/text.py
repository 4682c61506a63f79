"""Word rules and hash folds shared by the text operators.

Words are the runs of characters other than the six ASCII white-space characters. Only A-Z is
lower-cased. ``bytes.lower`` and ``bytes.split`` do exactly that on UTF-8.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_CHARS = 1 << 20  # texts that are worked on together have about this size


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of one text as UTF-8; none for null or blank text."""
    return (text or "").encode().lower().split()


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; null ids take fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def per_text(of: Callable[[str | None], object], kind: str, dtype: str | None = None):
    """A column function that applies ``of`` to each text of an Arrow batch. For a struct ``of`` returns a dict."""

    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([of(t) for t in texts], dtype=dtype)

    def batch_of_structs(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([of(t) for t in texts])

    return F.pandas_udf(batch_of_structs if kind.startswith("struct") else batch, kind)


def blocks(lengths: list[int], most: int):
    """Ranges of consecutive texts, each closed by the text that fills it."""
    start = size = 0
    for i, n in enumerate(lengths):
        size += n
        if size >= most or i == len(lengths) - 1:
            yield start, i + 1
            start, size = i + 1, 0
