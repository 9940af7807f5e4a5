"""Alignments match a plain walk over the tokens of both libraries. Texts are made up for the test."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from emporium.llm.alignment import align_run, align_tokens, token_groups
from emporium.llm.bpe import tokenizer_file
from emporium.llm.sparse import Rows, in_rows

A, B = tokenizer_file(), tokenizer_file("piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, n_links string"


def byte_of():
    """The byte behind each character of a byte-level vocabulary."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def expected(texts):
    left, right, table = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B), byte_of()
    left.encode_special_tokens = True
    found, count = [], Counter()
    for text in texts:
        links, groups, a, b = [], [], [], []
        if text:
            made = left.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(table[c] for c in t)) for i, t in zip(made.ids, made.tokens)]
            for i in right.encode(text):
                p = right.id_to_piece(i)
                b.append((i, bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode()))
            if {b"".join(t for _, t in side) for side in (a, b)} != {(" " + text).encode()}:
                a, b = [], []
        spans = [[(i, e - len(t), e) for (i, t), e in zip(s, np.cumsum([len(t) for _, t in s]).tolist())] for s in (a, b)]
        j = 0
        for i, s, e in spans[0]:
            while spans[1][j][2] <= s:
                j += 1
            k = j
            while k < len(spans[1]) and spans[1][k][1] < e:
                links.append((i, spans[1][k][0]))
                k += 1
        group = [[], []]
        ends = {e for *_, e in spans[1]}
        rest = iter(spans[1])
        for i, _, e in spans[0]:
            group[0].append(str(i))
            if e in ends:
                for k, _, f in rest:
                    group[1].append(str(k))
                    if f == e:
                        break
                groups.append(group)
                group = [[], []]
        count.update(set(links))
        found.append((len(a), len(b), groups, links))
    most = Counter()
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    rows = []
    for na, nb, groups, links in found:
        line = ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups)
        shared = sum(len(x) * len(y) for x, y in groups)
        best = sum(count[x] == most[x[0]] for x in links)
        rows.append((na, nb, len(groups), len(links), shared, best, sum(count[x] for x in links), sha256(line.encode()).hexdigest() if line else "", line))
    return rows


def texts():
    rng = random.Random(6)
    odd = ["a  b", " a", "a ", "a\n b", "a\n  b", "a   b", "a  b", "x▁ y", "▁", "<|endoftext|> x", "<s> x</s>", "it's", "日本 語", "\U0001f600\U0001f601 x", "é ﬁ", "\x00 a", " ", "  ", "\t", "café's 12,345.60", "a" * 3000, "Ж" * 900]
    yield from [None, "", *odd]
    parts = odd + ["the", "of", "ing", "tion", "straße", "\n", "\r\n", "  ", "...", "Hello", "hello,"]
    for _ in range(120):
        yield rng.choice(["", " "]).join(rng.choices([p for p in parts if "▁" not in p or rng.random() < 0.02], k=rng.randint(1, 30)))
    yield "word another; " * 60_000


def test_matches_a_plain_walk(spark):
    all_texts = list(texts())
    rows = [(i, t, "x") for i, t in enumerate(all_texts)] + [(500, "the end", "x"), (500, "the end", "x"), (None, "no id", "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    wanted = expected([t for _, t, _ in rows])
    found = align_tokens(df, A, B).collect()
    assert sorted(map(str, ((r[0], *w[:-1]) for r, w in zip(rows, wanted)))) == sorted(str(tuple(r)) for r in found)
    groups = {r["doc_id"]: r["groups"] for r in token_groups(df, A, B).collect()}
    assert all(groups[i] == wanted[i][-1] for i in range(len(all_texts)))
    assert align_tokens(df.limit(0), A, B).count() == 0


def test_slices_of_texts():
    made = pa.array(["é a", "", None, "ß b c", "ö", ""])
    for i in range(len(made)):
        assert align_run(made[i:], A, B).written() == align_run(made, A, B).written()[i:]


def test_products_of_sparse_matrices():
    rng = np.random.default_rng(2)
    for _ in range(20):
        a, b = (rng.integers(0, 3, size) * (rng.random(size) < 0.3) for size in ((7, 9), (9, 5)))

        def rows(m):
            return in_rows(*np.repeat(np.argwhere(m), m[m > 0], axis=0).reshape(-1, 2).T, *m.shape)

        made = rows(a) @ rows(b)
        dense = np.zeros((7, 5), int)
        dense[made.row, made.column] = made.value
        assert (dense == a @ b).all()
    empty = Rows.of(np.zeros(3, int), np.zeros(0, int), 4)
    assert (empty @ Rows.of(np.zeros(5, int), np.zeros(0, int), 2)).sizes.tolist() == [0, 0]
