"""Byte-level BPE as a transducer, and streaming decoding.

BPE tokens of a text are usually found by merging pairs again and again. Here
the merges become a finite-state transducer that reads bytes once and writes
tokens. It rests on one property of BPE: a token sequence is the encoding of
its bytes exactly if every two neighbours are, taken alone, the encoding of
theirs. So reading keeps, for every place where an unfinished token could have
begun, the tokens before it that are still open; what all of them share is
written every ``SETTLED`` bytes. These sets of places are the states. They are built when first
reached, as are the transitions between them (the full automaton would be far
too large), and the lookahead is bounded by the longest token.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence

import regex
from pyspark import SparkContext
from pyspark.sql import DataFrame

from .words import per_text, utf8

#: How texts are split before encoding; the rank files are made for this pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Transitions and encoded words that a Python worker keeps; each store starts again beyond it.
KEPT_MOVES = 400_000
KEPT_WORDS = 150_000

# Bytes read before the tokens shared by all open places are written.
SETTLED = 4096

# Tokens that are decoded at a time.
RUN = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _State(dict):
    """Next state and the token that ends there, by the byte read; found when first needed.

    ``places`` lists (bytes of a token begun, token before it), the place just reached last."""

    __slots__ = ("places", "move")

    def __init__(self, places: tuple, move: Callable[[tuple, int], tuple[_State, int]]) -> None:
        self.places, self.move = places, move

    def __missing__(self, byte: int) -> tuple[_State, int]:
        found = self[byte] = self.move(self.places, byte)
        return found


class BpeTransducer:
    """Encodes pieces of text given as bytes; tokens are named by their ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.length_of = {rank: len(token) for token, rank in ranks.items()}
        self.open = {token[:k] for token in ranks for k in range(1, len(token))}
        self._forget()

    def _forget(self) -> None:
        self._fit: dict[tuple[int | None, int], bool] = {}
        self._states: dict[tuple, _State] = {}
        self._moves = 0
        self._start = self._state(((b"", None),))

    def _state(self, places: tuple) -> _State:
        state = self._states.get(places)
        if state is None:
            state = self._states[places] = _State(places, self._move)
        return state

    def merge(self, text: bytes) -> list[int]:
        """Encoding by repeated merges of the pair with the lowest rank."""
        rank_of, never = self.ranks.get, 1 << 62
        parts = [text[k : k + 1] for k in range(len(text))]
        pairs = [rank_of(text[k : k + 2], never) for k in range(len(text) - 1)]
        while pairs:
            lowest = min(pairs)
            if lowest == never:
                break
            at = pairs.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = rank_of(parts[at - 1] + parts[at], never)
            if at < len(pairs):
                pairs[at] = rank_of(parts[at] + parts[at + 1], never)
        return [self.ranks[p] for p in parts]

    def _fits(self, before: int | None, token: int) -> bool:
        known = self._fit.get((before, token))
        if known is None:
            pair = [token] if before is None else [before, token]
            both = b"".join(map(self.bytes_of.__getitem__, pair))
            # Two tokens that are one token together would have been merged.
            known = (before is None or both not in self.ranks) and self.merge(both) == pair
            self._fit[before, token] = known
        return known

    def _move(self, places: tuple, byte: int) -> tuple[_State, int]:
        """State after ``byte``, and the token that ends there."""
        self._moves += 1
        read, items, ended = bytes((byte,)), [], None
        for begun, before in places:
            grown = begun + read
            if ended is None:
                token = self.ranks.get(grown)
                if token is not None and self._fits(before, token):
                    ended = token
            if grown in self.open:
                items.append((grown, before))
        return self._state((*items, (b"", ended))), ended

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if self._moves > KEPT_MOVES:
            self._forget()
        state, ends, out = self._start, [], []
        for first in range(0, len(piece), SETTLED):
            for byte in piece[first : first + SETTLED]:
                state, token = state[byte]
                ends.append(token)
            if first + SETTLED < len(piece):
                places = {len(ends) - len(begun) for begun, _ in state.places}
                while len(places) > 1:
                    last = max(places)
                    places.remove(last)
                    places.add(last - self.length_of[ends[last - 1]])
                shared = places.pop()
                out += self._back(ends, shared)
                del ends[:shared]
        return out + self._back(ends, len(ends))

    def _back(self, ends: list[int], at: int) -> list[int]:
        """Tokens up to a place. Each place knows the one token that ends there, so the way back is unique."""
        out, length_of = [], self.length_of
        while at:
            token = ends[at - 1]
            out.append(token)
            at -= length_of[token]
        return out[::-1]


class _Packed(dict):
    """Ids of each text as little-endian unsigned 32-bit integers, kept for
    short ones; begins again when full."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        packed = self.encode(text)
        if len(text) < 64:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[text] = packed
        return packed


class TextEncoder:
    """Encodes whole texts, keeping the ids of frequent words and pieces.

    A space before a visible character always begins a new piece, so texts are
    cut there first and each word is split and encoded once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.transducer = BpeTransducer(ranks)
        self._pieces = _Packed(lambda piece: pack_ids(self.transducer.encode(piece.encode())))
        self._after_space = _Packed(lambda word: self.encode_pieces(" " + word))
        self._space_run = regex.compile(r" \s").search
        self._split = regex.compile(SPLIT).findall

    def encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def packed(self, text: str) -> bytes:
        if self._space_run(text):
            return self.encode_pieces(text)
        first, *others = text.split(" ")
        return self.encode_pieces(first) + b"".join(map(self._after_space.__getitem__, others))


def pack_ids(ids: Iterable[int]) -> bytes:
    packed = array("I", ids)
    if _SWAP:
        packed.byteswap()
    return packed.tobytes()


def unpack_ids(packed: bytes) -> array:
    ids = array("I", packed)
    if _SWAP:
        ids.byteswap()
    return ids


_SWAP = array("H", b"\x01\x00")[0] != 1


def decode_stream(parts: Iterable[Sequence[int]], bytes_of: dict[int, bytes]) -> Iterator[str]:
    """Text of each run of tokens as soon as its characters are complete.

    The UTF-8 decoder keeps the bytes of an unfinished character until the
    next run; bytes that can't belong to a character become U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in parts:
        yield decoder.decode(b"".join(map(bytes_of.__getitem__, ids)))
    yield decoder.decode(b"", final=True)


_encoders: list[TextEncoder] = []


def _start(ranks: dict[bytes, int], one: Callable[[TextEncoder, bytes], tuple]) -> Callable[[bytes], tuple]:
    """A function of one text. Tasks that follow each other in a Python worker share an encoder."""
    if not _encoders or _encoders[0].transducer.ranks is not ranks:
        _encoders[:] = [TextEncoder(ranks)]
    encoder = _encoders[0]
    return lambda text: one(encoder, text)


def _digests(encoder: TextEncoder, text: bytes) -> tuple[int, str, str]:
    packed = encoder.packed(text.decode("utf-8", "replace"))
    ids, decoded = unpack_ids(packed), hashlib.sha256()
    runs = (ids[k : k + RUN] for k in range(0, len(ids), RUN))
    for part in decode_stream(runs, encoder.transducer.bytes_of):
        decoded.update(part.encode())
    return len(packed) // 4, hashlib.sha256(packed).hexdigest(), decoded.hexdigest()


def _ids(encoder: TextEncoder, text: bytes) -> tuple[list[int]]:
    return (unpack_ids(encoder.packed(text.decode("utf-8", "replace"))).tolist(),)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` and ``token_ids``, the ids of each row's whole text (null and
    empty texts have none). The rank file is read on the driver and sent to
    each executor once."""
    ranks = _shared_ranks(docs, ranks_path)
    encoded = per_text(lambda: _start(ranks.value, _ids), "token_ids array<int>")
    return docs.withColumn("token_ids", encoded(utf8("text"))["token_ids"])


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """A row per document that proves a round trip: ``n_tokens``,
    ``ids_sha256`` and ``decoded_sha256``, hashes of the ids (little-endian
    unsigned 32-bit integers) and of the bytes decoded from them."""
    ranks = _shared_ranks(docs, ranks_path)
    digested = per_text(
        lambda: _start(ranks.value, _digests), "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    return docs.select("doc_id", digested(utf8("text")).alias("digest")).select("doc_id", "digest.*")


def _shared_ranks(docs: DataFrame, ranks_path: str):
    context: SparkContext = docs.sparkSession.sparkContext
    return context.broadcast(read_ranks(ranks_path))
