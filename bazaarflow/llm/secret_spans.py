"""Secrets in whole texts: fixed patterns, and a conditional random field.

Three patterns find what is certain: values assigned to names such as
``password``, cloud access keys and long hexadecimal strings. A linear-chain
conditional random field finds what looks like them but has another form. It
tags each word as the begin of a secret, inside one or outside, from the word's
shape, the words around it and what kind of text it stands in; Viterbi decoding
picks the best tags together. Its teachers are the patterns' own finds in a
bounded sample of texts.

Every word of a text may be a secret, whatever its length and letters. Decoding
stays cheap as most words score so far on the outside that no tags around them
could change it; only the rows of words between these are decoded step by step,
with the same result.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sampling import lowest_hashes
from .words import per_text, utf8

#: Kind, pattern and the fewest characters of its last group (or of the whole match).
PATTERNS = (
    ("assign", re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 24),
)
KINDS = [kind for kind, _, _ in PATTERNS] + ["model"]

# Texts the field is fitted on: so many that look like holding a secret, and so many others.
FITTED_TEXTS = 2_000

# Words whose features a task keeps, and their characters; the store starts again beyond it.
KEPT_WORDS = 200_000
KEPT_LETTERS = 20_000_000

# Words of a row that the field is fitted on at a time.
ROW = 8

BUCKETS = 1 << 14
OUTSIDE, BEGIN, INSIDE = range(3)

_WORD = re.compile(r"\S+")
_KEY_LETTERS = string.ascii_letters + string.digits * 2 + "_-"
_WRAPPING = "\"'`()[]{}<>,;:.!?*#$%&|"

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of the patterns' finds, per kind from the left."""
    return [
        (m.start(), m.end(), kind)
        for kind, pattern, least in PATTERNS
        for m in pattern.finditer(text)
        if len(m[m.lastindex or 0]) >= least
    ]


def _shape(word: str) -> str:
    """Runs of capitals, small letters, digits and marks, as ``A``, ``a``, ``9`` and themselves."""
    plain = re.sub(r"[^\W\d_]", lambda m: "A" if m[0] != m[0].lower() else "a", re.sub(r"\d", "9", word))
    return re.sub(r"(.)\1+", r"\1", plain)


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode()) % BUCKETS


_KINDS = (("A", re.compile("[A-Z]")), ("a", re.compile("[a-z]")), ("9", re.compile("[0-9]")), ("-", re.compile(r"[^\w]")))
_HEX = re.compile("[0-9a-fA-F]+")


@lru_cache(1 << 16)
def _look(shape: str, runs: int, found: int, length: int, distinct: int, is_hex: bool, digits: int, quotes: tuple) -> list[int]:
    kinds = "".join(k for at, (k, _) in enumerate(_KINDS) if found >> at & 1)
    return [_bucket(f) for f in (
        "bias", f"shape {shape}", f"kinds {kinds}", f"length {length}", f"runs {runs} {kinds}", f"distinct {distinct}",
        f"hex {is_hex} {length // 2}", f"digits {digits}", f"quoted {quotes}",
    )]


def _features(word: str) -> list[int]:
    """Buckets of what the word shows itself (``OWN``), of what it is to the
    word after it, the second after it and the one before it, and its kinds of letters."""
    core, lower = word.strip(_WRAPPING), word[:80].lower().encode()
    if core.isalpha() and core[1:] == core[1:].lower():  # the most common shapes
        first = core[0] != core[0].lower()
        shape, digits = ("Aa" if len(core) > 1 else "A") if first else "a", 0
        found = 3 if first and core.isascii() and len(core) > 1 else 1 if first and core.isascii() else 2 if core.isascii() else -1
    else:
        shape, digits, found = _shape(core), sum(map(str.isdigit, core)), -1
    if found < 0:
        found = sum(bool(p.search(core)) << k for k, (_, p) in enumerate(_KINDS))
    look = _look(
        shape if len(shape) < 6 else "mixed", min(len(shape), 24) // 3, found, min(len(core), 64) // 4,
        min(len(set(core)), 32) // 4, bool(_HEX.fullmatch(core)), min(digits, 15) // 2, (word[:1] in _QUOTES, word[-1:] in _QUOTES),
    )
    return [*look, *(zlib.crc32(lower, place) % BUCKETS for place in (1, 2, 3)), found]


OWN, WIDTH = 9, 13


_QUOTES = ('"', "'", "`")


def _setting(text: str) -> int:
    """What kind of text it is: by its assignments, braces and line length."""
    lines = text.count("\n") + 1
    code = text.count("=") + text.count("{") + text.count(";")
    return 4 * min(3, code // lines) + min(3, len(text) // lines // 100)


# Bucket of each setting with each mix of kinds of letters.
_IN_SETTING = np.array([[_bucket(f"setting {s} {kinds}") for kinds in range(16)] for s in range(16)])


class _Words(dict):
    """Numbers words as they come and keeps their features; 0 is no word."""

    def __init__(self) -> None:
        self.flat, self.letters = array("i"), 0
        self[""]

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.letters += len(word)
        self.flat.extend(_features(word))
        return number

    def features(self, first: int = 0) -> np.ndarray:
        return np.array(self.flat[first * WIDTH :], np.int64).reshape(-1, WIDTH)

    def around(self, words: list[str]) -> np.ndarray:
        """Numbers of the words, with two places before them and one after."""
        numbers = np.zeros(len(words) + 3, np.int64)
        numbers[2:-1] = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return numbers


@dataclass
class SecretField:
    """Weights of word features per tag (``BUCKETS`` x 3) and of tag pairs."""

    emit: np.ndarray
    move: np.ndarray

    def word_scores(self, features: np.ndarray) -> np.ndarray:
        """What each word adds to the tags of itself, of the word after it, of
        the second after it and of the one before it."""
        own = sum(self.emit[features[:, k]] for k in range(OWN))
        return np.stack([own, *(self.emit[features[:, k]] for k in range(OWN, WIDTH - 1))])

    def decode(self, scores: np.ndarray, ends: bool) -> list[int]:
        """Viterbi: the tags with the best total score, after a word outside
        and, unless the text ends there, before another."""
        best, back = scores[0] + self.move[OUTSIDE], []
        for emitted in scores[1:]:
            through = best[:, None] + self.move
            back.append(through.argmax(0))
            best = through.max(0) + emitted
        tags = [int((best if ends else best + self.move[:, OUTSIDE]).argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]


class SpanFinder:
    """Tags whole texts by a field, keeping the scores of words."""

    def __init__(self, field: SecretField) -> None:
        self.field, self.in_setting = field, field.emit[_IN_SETTING]
        # The most that the tags around a word can speak for each tag instead of outside.
        into = (field.move - field.move[:, [OUTSIDE]]).max(0)
        self.gain = into + np.maximum(0, (field.move - field.move[OUTSIDE]).max(1))
        self._forget()

    def _forget(self) -> None:
        self.words, self.scored = _Words(), 0
        self.scores, self.kinds = np.zeros((4, 1024, 3)), np.zeros(1024, np.int64)

    def _score(self, words: list[str], setting: int) -> np.ndarray:
        if len(self.words) > KEPT_WORDS or self.words.letters > KEPT_LETTERS:
            self._forget()
        at, known = self.words.around(words), len(self.words)
        if known > self.scored:
            if known > len(self.kinds):
                more = 2 * known - len(self.kinds)
                self.scores = np.pad(self.scores, ((0, 0), (0, more), (0, 0)))
                self.kinds = np.pad(self.kinds, (0, more))
            features = self.words.features(self.scored)
            self.scores[:, self.scored : known] = self.field.word_scores(features)
            self.kinds[self.scored : known] = features[:, -1]
            self.scored = known
        own, before, earlier, after = self.scores
        total = own.take(at[2:-1], 0) + self.in_setting[setting].take(self.kinds[at[2:-1]], 0)
        return total + before.take(at[1:-2], 0) + earlier.take(at[:-3], 0) + after.take(at[3:], 0)

    def spans(self, text: str) -> Iterator[Span]:
        words = text.split()
        if not words:
            return
        scores = self._score(words, _setting(text))
        others = scores + self.gain
        open_words = np.flatnonzero(np.maximum(others[:, BEGIN], others[:, INSIDE]) >= scores[:, OUTSIDE] - 1e-9)
        places = None
        for row in np.split(open_words, np.flatnonzero(np.diff(open_words) > 1) + 1):
            tags = self.field.decode(scores[row], row[-1] == len(words) - 1) if len(row) else []
            for k, tag in enumerate(tags):
                if tag == OUTSIDE or tag == INSIDE and k and tags[k - 1] != OUTSIDE:
                    continue
                last = k
                while last + 1 < len(row) and tags[last + 1] == INSIDE:
                    last += 1
                places = places or [m.span() for m in _WORD.finditer(text)]
                start, end = places[row[k]][0], places[row[last]][1]
                found = text[start:end]
                start += len(found) - len(found.lstrip(_WRAPPING))
                end -= len(found) - len(found.rstrip(_WRAPPING))
                if end > start:
                    yield start, end, "model"


def _rewritten(text: str, draw: random.Random) -> str:
    """The text with each assigned secret drawn anew from letters of both
    cases, digits and marks: real keys use many alphabets."""

    def anew(m: re.Match[str]) -> str:
        value = "".join(draw.choices(_KEY_LETTERS, k=draw.randint(12, 60)))
        return text[m.start() : m.start(2)] + value

    return PATTERNS[0][1].sub(anew, text)


def _examples(texts: list[str], words: _Words) -> Counter[bytes]:
    """How often each row of ``ROW`` words comes in the texts, and in those with
    secrets drawn anew: the words' numbers with those around them, how many are
    words, which of them hold a secret's value (as bits), whether the word before
    does, the setting, and whether the words before are hidden. Rows with a secret
    come a second time so, for the field to learn from the shape alone."""
    draw, rows = random.Random(17), Counter()

    def read(text: str) -> None:
        at, setting = words.around(text.split()), _setting(text)
        count = len(at) - 3
        values = [
            m.start(m.lastindex or 0) for _, pattern, least in PATTERNS
            for m in pattern.finditer(text) if len(m[m.lastindex or 0]) >= least
        ]
        holds = np.zeros(-(-count // ROW) * ROW, np.int64)
        if values:
            starts = [m.start() for m in _WORD.finditer(text)]
            holds[np.searchsorted(starts, values, side="right") - 1] = 1
        bits = holds.reshape(-1, ROW) @ (1 << np.arange(ROW))
        table = np.zeros((len(bits), ROW + 8), np.int32)
        padded = np.pad(at, (0, len(holds) - count))
        table[:, : ROW + 3] = padded[np.arange(len(bits))[:, None] * ROW + np.arange(ROW + 3)]
        table[:, ROW + 3] = np.minimum(ROW, count - np.arange(len(bits)) * ROW)
        table[:, ROW + 4] = bits
        table[1:, ROW + 5] = holds[ROW - 1 : -1 : ROW]
        table[:, ROW + 6] = setting
        hidden = table[bits > 0]
        hidden[:, ROW + 7] = 1
        rows.update(r.tobytes() for part in (table, hidden) for r in part)

    for text in texts:
        read(text)
        if PATTERNS[0][1].search(text):
            for _ in range(3):
                read(_rewritten(text, draw))
    return rows


def fit_field(texts: list[str], passes: int = 60, rate: float = 0.5, penalty: float = 1e-4) -> SecretField:
    """Maximise the penalised likelihood of the tags of all words
    (forward-backward over many rows at once, each given the tag before it).
    Without any find to learn from, nothing is tagged."""
    words = _Words()
    counted = _examples(texts, words)
    table = np.frombuffer(b"".join(counted), np.int32).reshape(-1, ROW + 8)
    times = np.fromiter(counted.values(), float, len(counted))
    del counted
    field = SecretField(np.zeros((BUCKETS, 3)), np.zeros((3, 3)))
    secrets = times[table[:, ROW + 4] > 0].sum() if len(table) else 0
    if not secrets:
        field.emit[_bucket("bias"), OUTSIDE] = 1.0
        return field
    features = words.features()
    squares, one = [np.full((BUCKETS, 3), 1e-8), np.full((3, 3), 1e-8)], np.eye(3)
    everything = table, times
    for turn in range(passes):
        # Rows that the field is sure of hardly move it; they are looked at again every tenth time.
        whole = turn % 10 < 2
        if whole:
            table, times, unsure = *everything, []
        scores, in_setting, move = field.word_scores(features), field.emit[_IN_SETTING], np.exp(field.move)
        per_word, per_setting, moved = np.zeros((4, len(features), 3)), np.zeros((256, 3)), np.zeros((3, 3))
        for first in range(0, len(table), 1 << 16):
            part, weight = table[first : first + (1 << 16)], times[first : first + (1 << 16), None]
            shown = 1 - part[:, ROW + 7, None]
            at = (part[:, 2 : ROW + 2], part[:, 1 : ROW + 1] * shown, part[:, :ROW] * shown, part[:, 3 : ROW + 3])
            mixed = part[:, ROW + 6, None] * 16 + features[:, -1][at[0]]
            emitted = in_setting.reshape(256, 3).take(mixed, 0)
            for k in range(4):
                emitted += scores[k].take(at[k], 0)
            emitted = np.exp(emitted - emitted.max(2, keepdims=True))
            used = np.arange(ROW) < part[:, ROW + 3, None]
            truth = one[part[:, ROW + 4, None] >> np.arange(ROW) & 1]
            before = one[part[:, ROW + 5]]
            ahead, after = [before], [np.ones((len(part), 3))]
            for t in range(ROW):
                step = ahead[-1] @ move * emitted[:, t]
                ahead.append(np.where(used[:, t, None], step / step.sum(1, keepdims=True), ahead[-1]))
            for t in range(ROW - 1, 0, -1):
                step = (emitted[:, t] * after[-1]) @ move.T
                after.append(np.where(used[:, t, None], step / step.sum(1, keepdims=True), 1.0))
            error = np.zeros_like(emitted)
            for t, behind in enumerate(reversed(after)):
                chance = ahead[t + 1] * behind
                counts = weight * used[:, t, None]
                error[:, t] = counts * (truth[:, t] - chance / chance.sum(1, keepdims=True))
                here = emitted[:, t] * behind
                total = (ahead[t] @ move * here).sum(1, keepdims=True)
                last = truth[:, t - 1] if t else before
                moved += (last * counts).T @ truth[:, t] - move * ((ahead[t] * counts / total).T @ here)
            if whole:
                unsure.append(np.abs(error / weight[..., None]).max((1, 2)) > 1e-4)
            for tag in range(3):
                wrong = error[..., tag].ravel()
                per_setting[:, tag] += np.bincount(mixed.ravel(), wrong, 256)
                for k in range(4):
                    per_word[k, :, tag] += np.bincount(at[k].ravel(), wrong, len(features))
        if whole:
            chosen = np.concatenate(unsure)
            table, times = table[chosen], times[chosen]
        slope = np.zeros((BUCKETS, 3))
        for tag in range(3):
            slope[:, tag] += np.bincount(_IN_SETTING.ravel(), per_setting[:, tag], BUCKETS)
            for k in range(WIDTH - 1):
                slope[:, tag] += np.bincount(features[:, k], per_word[max(0, k - OWN + 1), :, tag], BUCKETS)
        for values, gained, square in zip((field.emit, field.move), (slope, moved), squares):
            gained = gained / secrets - penalty * values
            square += gained**2
            values += rate * gained / np.sqrt(square)
    return field


def find_spans(text: str, finder: SpanFinder) -> list[Span]:
    """The patterns' spans, and the field's where no pattern found anything,
    by start and kind. Offsets count code points; the end is exclusive."""
    spans = pattern_spans(text)
    spans += [s for s in finder.spans(text) if not any(s[0] < b and a < s[1] for a, b, _ in spans)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """A row per document: ``doc_id``, finds per pattern (``n_assign``,
    ``n_access``, ``n_hex``), ``base_sha256`` (hash of the patterns' spans as
    ``kind:start:end``, comma-joined) and ``spans`` (all spans, joined alike).

    Null and empty texts have no spans. Repeated rows get the same result each;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    looks_secret = F.col("text").rlike("|".join([
        r"(?i)(?:password|passwd|secret|token|api_?key)[\"']? *[:=]", "AKIA[A-Z0-9]{16}", "(?-i)[0-9a-f]{24}"]))
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    picked = lowest_hashes(texts, FITTED_TEXTS, "doc_id", group=looks_secret)
    field = fit_field([r.text for r in picked.select("text").collect()])

    def start() -> Callable[[bytes], tuple]:
        finder = SpanFinder(field)

        def one(raw: bytes) -> tuple:
            spans = find_spans(raw.decode("utf-8", "replace"), finder)
            base = [s for s in spans if s[2] != "model"]
            counts = [sum(s[2] == kind for s in base) for kind in KINDS[:3]]
            return (*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans))

        return one

    found = per_text(start, "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")
    return docs.select("doc_id", found(utf8("text")).alias("found")).select("doc_id", "found.*")
