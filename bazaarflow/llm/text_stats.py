"""Counts that quality rules and the quality score are built on."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from .words import WordHashes, per_text, utf8, windows

SYMBOLS = b"#*$%&|<>"
_BREAK_BYTES = b" \t\n\x0b\x0c\r"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_upper", "n_digits", "n_marks",
)


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a 3-word window which occurs twice or more."""
    found = windows(hashes, 3)
    if not len(found):
        return 0
    _, which, times = np.unique(found, return_inverse=True, return_counts=True)
    covered = np.zeros(len(hashes), bool)
    again = times[which] > 1
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def count_text(text: bytes, hashes_of: WordHashes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text in UTF-8."""
    hashes = hashes_of.of(text.split())
    lines = [line for line in text.split(b"\n") if line.strip()]
    in_words = np.frombuffer(text.translate(None, _BREAK_BYTES), np.uint8)
    size = len(text)
    return (
        len(hashes),
        int(np.count_nonzero((in_words & 0xC0) != 0x80)),
        size - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(hashes),
        len(lines),
        len(np.unique(hashes)),
        size - len(text.translate(None, _UPPER)),
        size - len(text.translate(None, _DIGITS)),
        size - len(text.translate(None, b"!?")),
    )


def _counter() -> Callable[[bytes], tuple[int, ...]]:
    hashes_of = WordHashes()
    return lambda text: count_text(text, hashes_of)


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` and the struct ``counts`` of each row's whole text; null and
    empty texts count zero everywhere."""
    counted = per_text(_counter, ", ".join(f"{c} bigint" for c in COUNTS))
    return docs.withColumn("counts", counted(utf8(text)))
