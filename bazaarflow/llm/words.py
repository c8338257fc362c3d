"""Words and word shingles of whole texts, as arrays of 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return: exactly what ``bytes.split()`` separates in
UTF-8, where these six bytes never occur inside another character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Words whose hashes a task keeps; the cache starts again beyond it.
CACHED_WORDS = 500_000

# Texts of a batch that are Python objects at the same time.
TEXTS_AT_ONCE = 500

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class WordHashes(dict):
    """Hash of each word, computed at its first use."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def spread_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values, so that any of their bits may
    be used to sort them into parts."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive words, in order."""
    count = len(hashes) - size + 1
    if count <= 0:
        return hashes[:0]
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = out * _ODD + hashes[k : k + count]
    return spread_bits(out)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles in ascending order; a shorter text is one shingle."""
    if not len(hashes):
        return hashes
    return np.unique(windows(hashes, min(size, len(hashes))))


def utf8(text: str | Column) -> Column:
    """The text's bytes, null as empty: cheaper to hand to Python than text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def word_count(text: str) -> Column:
    """Number of words, counted without leaving the JVM; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def per_text(start: Callable[[], Callable[[bytes], tuple]], schema: str) -> Callable[[Column], Column]:
    """A column function that runs Python once per text and returns a struct.

    ``start`` is called once per task and gives the function of one text in
    UTF-8, which may keep caches. Texts go to Python in Arrow batches; the
    row's other columns stay in the JVM.
    """
    target = StructType.fromDDL(schema)
    fields = [pa.field(f.name, _ARROW[f.dataType.simpleString()]) for f in target.fields]

    def results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = start()
        for batch in batches:
            done = []
            for at in range(0, max(1, len(batch)), TEXTS_AT_ONCE):
                columns = list(zip(*map(one, batch.slice(at, TEXTS_AT_ONCE).to_pylist()))) or [()] * len(fields)
                done.append(pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], fields=fields))
            yield pa.concat_arrays(done)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from results(batches)
        # Spark keeps the worker for later tasks; what this one used would count against them.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(run, target).asNondeterministic()


_ARROW = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
}
