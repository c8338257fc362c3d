"""How far the word use of each source departs from its language and from the
other sources of the language.

Terms are shuffled as 64-bit digests, never as text: a document's terms are
counted where it is read, and the counts meet by digest. The spellings stay
behind in the written counts. They are read again for two things only: the
smallest and largest spelling of each digest in use show whether two terms
share it (these few are then counted apart by spelling), and the terms that
reach the output get their text back.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sinks.handover import Handover
from .words import utf8

# Documents of a language that must hold a term for it to count.
MIN_DOCUMENTS = 10

#: Terms listed for each source.
TOP_TERMS = 10

# Shares are whole billionths.
SCALE = 1_000_000_000

# Distinct terms, and bytes of text, that a task counts before it hands its counts on.
HELD_TERMS = 500_000
HELD_BYTES = 128_000_000

# Digests of frequent terms are broadcast up to this many, else joined by shuffle.
BROADCAST_DIGESTS = 1_000_000

# Rows (term and source) that one task compares.
BLOCK_ROWS = 100_000

# Cells of (terms x sources) compared at a time.
CELLS = 2_000_000

_KEEP = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

_COUNTED = "lang string, source string, term string, occurrences bigint, documents bigint"


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters, A-Z in lower case."""
    return text.translate(_KEEP).split()


def _emit(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (occurrences, documents) in held.items():
        terms = list(occurrences)
        for k in range(0, len(terms), 50_000):
            part = terms[k : k + 50_000]
            columns = [
                pa.array([lang] * len(part), pa.string()),
                pa.array([source] * len(part), pa.string()),
                pa.array(part, pa.binary()).cast(pa.string()),
                pa.array(map(occurrences.__getitem__, part), pa.int64()),
                pa.array(map(documents.__getitem__, part), pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "occurrences", "documents"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, within one task."""
    held: dict = defaultdict(lambda: (Counter(), Counter()))
    n_terms = n_bytes = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            occurrences, documents = held[lang, source]
            found, known = Counter(terms_of(text)), len(occurrences)
            occurrences.update(found)
            documents.update(found.keys())
            n_terms += len(occurrences) - known
            n_bytes += len(text)
            if n_terms >= HELD_TERMS or n_bytes >= HELD_BYTES:
                yield from _emit(held)
                held.clear()
                n_terms = n_bytes = 0
    yield from _emit(held)


def term_digest(term: Column) -> Column:
    return F.xxhash64(term)


def _share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(SCALE * (count + 2) / (total + 2 * terms))``, exact at any size."""
    above = (count + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", above, (total + 2 * terms).cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compare(shares: pa.Table, groups: pa.Table) -> pa.Table:
    """Summed distance of every two sources of a language over one block of terms."""
    groups = groups.sort_by("source")
    sources, absent = groups["source"], groups["absent"].to_numpy()
    total = np.zeros((len(absent), len(absent)), np.int64)
    if len(shares):
        at = pa.compute.index_in(shares["source"], sources.combine_chunks()).to_numpy()
        keys = np.rec.fromarrays([shares["digest"].to_numpy(), shares["part"].to_numpy()])
        _, term = np.unique(keys, return_inverse=True)
        order = np.argsort(term, kind="stable")
        at, term, p = at[order], term[order], shares["p"].to_numpy()[order]
        step = max(1, CELLS // len(absent))
        for first in range(0, int(term[-1]) + 1, step):
            a, b = np.searchsorted(term, [first, first + step])
            block = np.tile(absent, (int(term[b - 1]) - first + 1, 1))
            block[term[a:b] - first, at[a:b]] = p[a:b]
            for k in range(len(absent)):
                one = block[:, k : k + 1]
                total[k] += ((one - block) ** 2 // (one + block)).sum(axis=0)
    one, other = np.nonzero(~np.eye(len(absent), dtype=bool))
    return pa.table({
        "lang": pa.array([groups["lang"][0].as_py()] * len(one), pa.string()),
        "source": sources.take(pa.array(one)).cast(pa.string()),
        "item": sources.take(pa.array(other)).cast(pa.string()),
        "value": pa.array(total[one, other], pa.int64()),
    })


def audit_sources(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top: int = TOP_TERMS,
    digest: Callable[[Column], Column] = term_digest,
) -> DataFrame:
    """How the sources of each language differ, as ranked rows of two parts:
    ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    ``pair`` compares a source with each other source of its language; ``term``
    lists the ``top`` terms that it uses more than the language as a whole.
    Every use is smoothed, so terms that a source lacks count too, and all
    arithmetic is on whole numbers, so reruns agree to the last digit. Ties are
    ranked by item.

    Only terms in at least ``min_documents`` documents of the language count.
    Null text, language and source count as empty. A source without terms is
    compared like any other; in a language that keeps no term all values are 0.
    Each document is one row, so repeated rows count each time. The pairs of a
    language need memory for the square of its number of sources, which is also
    the number of rows returned.
    """
    work = Handover(docs.sparkSession, "source-divergence")
    named = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]
    counted = work.save(
        docs.select(*named, utf8("text").alias("text"))
        .mapInArrow(_count_terms, _COUNTED)
        .withColumn("digest", digest(F.col("term")))
    )

    # Only digests that enough documents of a language hold can belong to a kept
    # term. Most terms are rare, so little is left to shuffle after this.
    frequent = work.save(
        counted.groupBy("lang", "digest")
        .agg(F.sum("documents").alias("documents"))
        .where(F.col("documents") >= min_documents)
        .select("lang", "digest")
    )
    few = frequent.count() <= BROADCAST_DIGESTS
    counted = counted.join(F.broadcast(frequent) if few else frequent, ["lang", "digest"], "left_semi")
    spelled = work.save(
        counted.groupBy("digest")
        .agg(F.min("term").alias("term"), F.max("term").alias("last"))
    )
    shared = work.save(
        counted.join(spelled.where("term <> last").select("digest"), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.array_sort(F.collect_set("term")).alias("spellings"))
    )

    # Counts by digest; terms that share one are told apart by their place among its spellings.
    alone = counted.join(shared, "digest", "left_anti").withColumn("part", F.lit(0).cast("long"))
    apart = counted.join(shared, "digest").withColumn("part", F.array_position("spellings", F.col("term")))
    columns = ["lang", "source", "digest", "part", "occurrences", "documents"]
    terms = work.save(
        alone.select(columns)
        .unionByName(apart.select(columns))
        .groupBy("lang", "source", "digest", "part")
        .agg(F.sum("occurrences").alias("n"), F.sum("documents").alias("documents"))
        .groupBy("lang", "digest", "part")
        .agg(
            F.sum("n").alias("n_lang"),
            F.sum("documents").alias("documents"),
            F.collect_list(F.struct("source", "n")).alias("uses"),
        )
        .where(F.col("documents") >= min_documents)
    )

    uses = terms.select("lang", "digest", "part", "n_lang", F.inline("uses"))
    by_lang = terms.groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("n_lang").alias("total_lang"), F.sum(F.size("uses")).alias("rows")
    )
    by_source = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = work.save(
        docs.select(*named).distinct()
        .join(by_source, ["lang", "source"], "left")
        .join(by_lang, "lang", "left")
        .na.fill(0)
    )
    shares = work.save(
        uses.join(groups, ["lang", "source"]).select(
            "lang", "source", "digest", "part",
            F.floor(F.col("rows") / BLOCK_ROWS).cast("int").alias("last_block"),
            _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
            _share(F.col("n_lang"), F.col("total_lang"), F.col("terms")).alias("q"),
        )
    )
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    best = (
        shares.where("p > q")
        .withColumn("value", _distance(F.col("p"), F.col("q")))
        .withColumn("place", F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"))))
        .where(F.col("place") <= top)
        .join(spelled.select("digest", "term"), "digest")
        .join(shared, "digest", "left")
        .withColumn("item", F.when(F.col("part") == 0, F.col("term")).otherwise(F.expr("get(spellings, int(part) - 1)")))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= top)
    )

    blocks = F.sequence(F.lit(0), F.floor(F.col("rows") / BLOCK_ROWS).cast("int"))
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    pairs = (
        shares.withColumn("block", F.pmod(F.xxhash64("digest"), F.col("last_block") + 1).cast("int"))
        .select("lang", "block", "source", "digest", "part", "p")
        .groupBy("lang", "block")
        .cogroup(
            groups.select("lang", F.explode(blocks).alias("block"), "source", absent.alias("absent"))
            .groupBy("lang", "block")
        )
        .applyInArrow(_compare, "lang string, source string, item string, value bigint")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(ranked))
    )

    def part(name: str, rows: DataFrame) -> DataFrame:
        return rows.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")

    return part("pair", pairs).unionByName(part("term", best))
