"""Word tokens against the tokenizer library, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from bazaarflow.llm.queries import word_vocabulary
from bazaarflow.llm.word_bpe import FragmentEncoder, WordVocabulary, encode_words, word_token_digests

ODD = [
    None, "", " \n\t", "a", "it's I'LL 12a3 ...!!", "ΑΣ ΟΔΟΣ", "İstanbul ǅ ß", "é a ́ x́",
    "<|endoftext|>x <|startoftext|><|endoftext|> <|EndOfText|>", "\x1c\x1da\x85b\xa0c", "日本語のテキスト" * 20,
    "a" * 5000, "ab1" * 3000, "👩‍👩‍👧 🇩🇪!!", "\x00\x01 x\x00y", "ﬁ Å ½ ² ٣", "word " * 30_000,
]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(7)
    blocks = [(32, 127), (32, 127), (160, 0x500), (0x500, 0x3000), (0x3000, 0xD7FF), (0xE000, 0x1FFFF), (32, 33)]
    return ODD + ["".join(chr(draw.randrange(*draw.choice(blocks))) for _ in range(12)) for _ in range(2000)]


def test_ids_and_decoded_text_equal_the_library(spark, texts):
    library = Tokenizer.from_file(word_vocabulary())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    ids = {k: library.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(texts)}
    assert {r.doc_id: r.word_ids for r in encode_words(docs, word_vocabulary()).collect()} == ids
    for r in word_token_digests(docs, word_vocabulary()).collect():
        decoded = library.decode(ids[r.doc_id], skip_special_tokens=False)
        assert r.n_tokens == len(ids[r.doc_id])
        assert r.ids_sha256 == hashlib.sha256(np.array(ids[r.doc_id], "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    with pytest.raises(ValueError):
        encode_words(docs, word_vocabulary(), into="TEXT")


def test_words_are_cut_only_where_no_token_reaches():
    encoder = FragmentEncoder(WordVocabulary.read(word_vocabulary()))
    word = "helloqzxjvworldqqjz"
    fragments = encoder.fragments(word)
    assert "".join(fragments) == word and len(fragments) > 1
    for left, right in zip(fragments, fragments[1:]):
        assert not any(left[-1] + right[0] in token for token in encoder.vocabulary.ids)
