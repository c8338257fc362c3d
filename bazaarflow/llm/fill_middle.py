"""Fill-in-middle examples: each text is cut in three and its middle moved last.

Cuts fall between tokens (a run of ASCII letters, or one other character), so
a cut is a rank among the tokens, while the text is sliced by characters. An
indexable skip list turns one into the other: its lowest lane links token to
token, each express lane above skips ``STRIDE`` links of the lane below, and
every link knows how many tokens and how many code points it spans. Going down
the lanes while adding up both widths ends exactly at the wanted token and
tells its position in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import utf8

# Links of a lane that one link of the lane above spans.
STRIDE = 32

#: Marks that stand before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

_CUTS = "n bigint, first_cut bigint, second_cut bigint"
_CUTS_ARROW = [pa.field(name, pa.int64()) for name in ("n", "first_cut", "second_cut")]


def token_widths(text: bytes) -> np.ndarray:
    """Code points of each token of a text in UTF-8."""
    read = np.frombuffer(text, np.uint8)
    read = read[(read & 0xC0) != 0x80]  # the first byte of each character
    letter = ((read | 0x20) >= ord("a")) & ((read | 0x20) <= ord("z"))
    begins = np.ones(len(read), bool)
    begins[1:] = ~(letter[1:] & letter[:-1])
    return np.diff(np.flatnonzero(begins), append=len(read))


class TokenSkipList:
    """Tokens of one text, found by rank."""

    def __init__(self, widths: np.ndarray) -> None:
        self.n = len(widths)
        lanes = [(np.ones(self.n, np.int64), widths.astype(np.int64))]
        while len(lanes[-1][0]) > STRIDE:
            units, points = lanes[-1]
            ahead = np.arange(0, len(units), STRIDE)
            lanes.append((np.add.reduceat(units, ahead), np.add.reduceat(points, ahead)))
        self.lanes = lanes[::-1]

    def position(self, rank: int) -> int:
        """Code points before the token of this rank; ``n`` is the end."""
        link = passed = position = 0
        for units, points in self.lanes:
            link *= STRIDE
            while link < len(units) and passed + units[link] <= rank:
                passed += int(units[link])
                position += int(points[link])
                link += 1
        return position


def _cut(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    found = []
    for text, *draws in zip(texts.to_pylist(), one.to_pylist(), other.to_pylist()):
        tokens = TokenSkipList(token_widths(text))
        ranks = sorted(draw % (tokens.n + 1) for draw in draws)
        found.append((tokens.n, *map(tokens.position, ranks)))
    columns = list(zip(*found)) or [()] * 3
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=_CUTS_ARROW)


def _cut_batches(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    return (_cut(*batch) for batch in batches)


def fill_in_middle(docs: DataFrame, seed: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per row of ``docs``: its ``key``, ``n`` (tokens), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``, the rearranged text.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``, the unchanged text. A tenth of all texts stay plain, and so do
    empty and null ones and those that contain one of the marks; they have no
    widths. All choices are drawn from a hash of ``seed`` and ``key``, so they
    are the same in every run; rows with equal keys draw alike, and a null key
    counts as an empty one.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)

    def draw(k: int) -> Column:
        return F.conv(F.substring("drawn", 8 * k + 1, 8), 16, 10).cast("long")

    plain = (F.col("whole") == "") | (draw(2) % 100 >= 100 - PLAIN_PERCENT)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains("whole", F.lit(mark))
    form = F.when(plain, "plain").when(draw(3) % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    cuts = F.arrow_udf(_cut_batches, _CUTS).asNondeterministic()(utf8("whole"), draw(0), draw(1))
    rows = (
        docs.select(F.col(key).alias("key"), whole.alias("whole"), drawn.alias("drawn"))
        .select("key", "whole", form.alias("form"), cuts.alias("cuts"))
        .select("key", "whole", "form", "cuts.*")
    )

    def part(begin: Column, width: Column) -> Column:
        return F.substring("whole", (begin + 1).cast("int"), width.cast("int"))

    prefix_chars, middle_chars = F.col("first_cut"), F.col("second_cut") - F.col("first_cut")
    prefix = F.concat(F.lit(PREFIX), part(F.lit(0), prefix_chars))
    middle = F.concat(F.lit(MIDDLE), part(F.col("first_cut"), middle_chars))
    suffix = F.concat(F.lit(SUFFIX), part(F.col("second_cut"), F.length("whole")))
    cut = F.col("form") != "plain"
    return rows.select(
        F.col("key").alias(key),
        "n",
        "form",
        F.when(cut, prefix_chars).alias("prefix_chars"),
        F.when(cut, middle_chars).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("whole"))
        .alias("output"),
    )


def restore_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged, from what it returned."""
    parts = F.split(output, "<[PSM]>", -1)
    psm = F.concat(parts[1], parts[3], parts[2])
    spm = F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def arrangement_digests(rearranged: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle`` with hashes of ``output`` and of the text
    restored from it instead of the text itself."""
    restored = restore_text(F.col("output"), F.col("form"))
    return rearranged.withColumns(
        {"output_sha256": F.sha2("output", 256), "restored_sha256": F.sha2(restored, 256)}
    ).drop("output")
