"""BPE encoding against the reference implementation of the same file."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import pytest

from gymledger.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "  a  b\n\n c", "don't we'll I'D", "naïve Straße 東京 🙂🙂 é", "x" * 3000,
       "ab" * 2000, "<|endoftext|>a<|endoftext|><|endoftext|> b", "<|endoftext", "\x00\x01\r\n\t",
       "1234567890 12,5 ½²", "the quick brown fox " * 300, "　 x  y", "=" * 500]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def ours():
    with open(FILE, encoding="utf-8") as f:
        return bpe.ByteBpe(f.read())


def random_texts():
    rng = random.Random(5)
    alphabet = "aeinorst  ETH.,'\néß1230-_一\U0001f600"
    return ["".join(rng.choices(alphabet, k=rng.randrange(1, 300))) for _ in range(300)]


def test_ids_and_texts_equal_the_library(ours, library):
    for text in ODD + random_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids
        assert ours.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_tables(documents, library):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(3, ODD[3]), (99, None)]
    got = bpe.token_digests(documents(rows), FILE).collect()
    want = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(),
                     sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, got)) == sorted(want)
    full = bpe.tokenized(documents(rows), FILE)
    assert full.filter("decoded != coalesce(text, '')").count() == 0
    assert bpe.tokenized(documents(rows).filter("false"), FILE).count() == 0
