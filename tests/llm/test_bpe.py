"""Joined encodings equal those of whole texts, and decoding gives the texts back."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from emporium.llm.bpe import decode_tokens, encode_texts, encoder, tokenizer_file


@pytest.fixture(scope="module")
def tok():
    return encoder(tokenizer_file())


def reference(text):
    return Tokenizer.from_file(tokenizer_file()).encode(text, add_special_tokens=False).ids if text else []


def test_joins_equal_whole_encodings(tok):
    whole = Tokenizer.from_file(tokenizer_file())
    rng = random.Random(1)
    pieces = ["the", " ", "  ", "\n", "\t", "'s", "'", "'ll", "é", "日本", "😀", "x", "ing", "12", "!!", "<|endoftext|>", " ", "tion", ".", " a"]
    for n in range(3000):
        few = rng.sample(pieces, rng.randint(1, 6))
        text = "".join(rng.choices(few, k=rng.randint(1, 60)))
        parts = tok.parts(text, rng.choice([1, 3, 9, 20]))
        assert "".join(parts) == text
        nodes = [(p.encode(), ids) for p, ids in zip(parts, tok.encode(parts))]
        while len(nodes) > 1:
            nodes = [tok.join(*nodes[:2])] + nodes[2:]
        assert nodes[0][1].tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_round_trip(spark):
    texts = [None, "", "a b", "a b", "é" * 300, "word " * 200, "x" * 999, "x" * 999, "y <|endoftext|> 's"]
    docs = spark.createDataFrame([(i if i else None, t, "e") for i, t in enumerate(texts)] + [(7, "x" * 999, "f")], "doc_id long, text string, n_tokens string")
    tokens = encode_texts(docs, tokenizer_file(), leaf_chars=50)
    rows = decode_tokens(tokens, tokenizer_file()).collect()
    assert sorted(((r["doc_id"] or 0, r["text"]) for r in rows)) == sorted([(i, t or "") for i, t in enumerate(texts)] + [(7, "x" * 999)])
    ids = {r["doc_id"]: np.frombuffer(r["token_ids"], "<u4").tolist() for r in tokens.collect()}
    assert all(ids[i] == reference(t) for i, t in enumerate(texts) if i and t)
