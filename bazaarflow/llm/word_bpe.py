"""BPE with word ends, encoded in pieces that are cut where no token can reach.

A merge only ever makes tokens of the vocabulary. So where two neighbouring
bytes occur side by side in no token at all, no merge crosses them, and a word
may be cut there before anything is merged: its fragments are encoded one by
one and their tokens put together. This keeps long unbroken runs short.

The vocabulary file also says how texts are normalised and split into words.
Both leave the words on each side of white space alone, so texts are cut there
first and each word is encoded once. The ``tokenizers`` library normalises,
splits and merges single fragments; it is never given a whole text.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import regex
from pyspark import SparkContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE

from .byte_bpe import pack_ids, unpack_ids
from .words import per_text, utf8

# Runs and words that a Python worker keeps, up to this length; each store begins again when full.
KEPT = 250_000
KEPT_LENGTH = 48

_PRINTABLE = re.compile("[!-~]+").fullmatch


@dataclass(frozen=True)
class WordVocabulary:
    """Content of a vocabulary file, in the form that is sent to executors."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    word_end: str
    marks: dict[str, int]
    split: str
    steps: str

    @classmethod
    def read(cls, path: str) -> WordVocabulary:
        with open(path, encoding="utf-8") as file:
            whole = json.load(file)
        model = whole["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        split = next(s["pattern"]["Regex"] for s in whole["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split")
        marks = {token["content"]: token["id"] for token in whole["added_tokens"]}
        ids = model["vocab"]
        whole |= {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        return cls(ids, merges, model["end_of_word_suffix"], marks, split, json.dumps(whole))


class _Kept(dict):
    """Packed ids by run or word, kept for short ones."""

    def __init__(self, find: Callable[..., bytes]) -> None:
        self.find = find

    def __missing__(self, key: bytes | str) -> bytes:
        found = self.find(key)
        if len(key) <= KEPT_LENGTH:
            if len(self) >= KEPT:
                self.clear()
            self[key] = found
        return found


class FragmentEncoder:
    """Encodes words fragment by fragment and decodes tokens."""

    def __init__(self, vocabulary: WordVocabulary) -> None:
        self.vocabulary = vocabulary
        steps = Tokenizer.from_str(vocabulary.steps)
        self._normal, self._words = steps.normalizer.normalize_str, steps.pre_tokenizer.pre_tokenize_str
        self._split = regex.compile(vocabulary.split).findall
        self._merge = BPE(vocabulary.ids, vocabulary.merges).tokenize
        self._merge_last = BPE(vocabulary.ids, vocabulary.merges, end_of_word_suffix=vocabulary.word_end).tokenize
        end = vocabulary.word_end
        bare = {token.removesuffix(end) for token in vocabulary.ids}
        self.joined = {pair for token in bare for pair in zip(token, token[1:])}
        self.text_of = {i: token.encode() for token, i in (vocabulary.ids | vocabulary.marks).items()}
        self._marks = re.compile("(" + "|".join(map(re.escape, vocabulary.marks)) + ")") if vocabulary.marks else None
        self._runs = _Kept(lambda run: self.encode_run(run.decode("utf-8", "replace")))
        self._known = _Kept(lambda word: pack_ids(self.encode_word(word)))

    def fragments(self, word: str) -> list[str]:
        """``word`` (bytes written as characters) cut at all pairs that no token holds."""
        pairs = list(zip(word, word[1:]))
        if self.joined.issuperset(pairs):
            return [word]
        cuts = [k for k, pair in enumerate(pairs, 1) if pair not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def encode_word(self, word: str) -> list[int]:
        *inner, last = self.fragments(word)
        ids = [token.id for fragment in inner for token in self._merge(fragment)]
        return ids + [token.id for token in self._merge_last(last)]

    def words(self, text: str) -> list[str]:
        """Words of a text without white space, their bytes written as characters."""
        if _PRINTABLE(text):  # these bytes are written as themselves
            return self._split(text.lower())
        return [word for word, _ in self._words(self._normal(text))]

    def encode_run(self, text: str) -> bytes:
        """Packed tokens of a text without white space. Marks in it are tokens of their own."""
        packed = []
        for k, part in enumerate(self._marks.split(text) if self._marks else [text]):
            if k % 2:
                packed.append(pack_ids([self.vocabulary.marks[part]]))
            elif part:
                packed += map(self._known.__getitem__, self.words(part))
        return b"".join(packed)

    def packed(self, text: bytes) -> bytes:
        """Ids of a whole text in UTF-8, as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._runs.__getitem__, text.split()))

    def decode(self, ids: Iterable[int]) -> bytes:
        """The tokens as the vocabulary writes them, with spaces between, in UTF-8."""
        return b" ".join(map(self.text_of.__getitem__, ids))


_encoders: list[FragmentEncoder] = []


def _start(vocabulary: WordVocabulary, one: Callable[[FragmentEncoder, bytes], tuple]) -> Callable[[bytes], tuple]:
    """A function of one text. Tasks that follow each other in a Python worker share an encoder."""
    if not _encoders or _encoders[0].vocabulary is not vocabulary:
        _encoders[:] = [FragmentEncoder(vocabulary)]
    encoder = _encoders[0]
    return lambda text: one(encoder, text)


def _ids(encoder: FragmentEncoder, text: bytes) -> tuple[array]:
    return (unpack_ids(encoder.packed(text)),)


def _digests(encoder: FragmentEncoder, text: bytes) -> tuple[int, str, str]:
    packed = encoder.packed(text)
    decoded = encoder.decode(unpack_ids(packed))
    return len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()


def _shared(docs: DataFrame, path: str):
    context: SparkContext = docs.sparkSession.sparkContext
    return context.broadcast(WordVocabulary.read(path))


def encode_words(docs: DataFrame, path: str, text: str = "text", into: str = "word_ids") -> DataFrame:
    """``docs`` and the column ``into``: the token ids of each row's whole text
    under the vocabulary file ``path``. Null and empty texts, and those of
    white space only, have none; a column already named ``into`` is an error.
    The file is read on the driver and sent to each executor once."""
    if into.lower() in map(str.lower, docs.columns):
        raise ValueError(f"the table already has a column {into!r}")
    vocabulary = _shared(docs, path)
    encoded = per_text(lambda: _start(vocabulary.value, _ids), f"{into} array<int>")
    return docs.withColumn(into, encoded(utf8(text))[into])


def word_token_digests(docs: DataFrame, path: str) -> DataFrame:
    """A row per document that proves a round trip: ``n_tokens``,
    ``ids_sha256`` and ``decoded_sha256``, hashes of the ids (little-endian
    unsigned 32-bit integers) and of the text decoded from them."""
    vocabulary = _shared(docs, path)
    digested = per_text(
        lambda: _start(vocabulary.value, _digests), "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    return docs.select("doc_id", digested(utf8("text")).alias("digest")).select("doc_id", "digest.*")
