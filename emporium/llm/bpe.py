"""Byte-pair encoding and decoding with a given tokenizer file; long texts by tree concatenation.

Ordinary texts are encoded as they are. A long text is halved until its parts are short, and the
parts are encoded in parallel, in any task. Neighbouring parts are then joined pair by pair: the
tokens around a join are encoded again as one window, which grows until its first and last token
are the ones that the sides already had. In byte-pair encoding a sequence is the encoding of its
text exactly if every two neighbouring tokens are, so the joined sequence then equals that of the
whole text. A text without any split point (one endless word) is handled the same way.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.text import add_columns, column, map_runs
from emporium.sources.tables import read_table

LEAF_CHARS = 32_768


#: How byte-level tokenizers split a text into words before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """A byte-level tokenizer file, whose encodings of neighbouring texts can be joined.

    The file's vocabulary lists merges in the order of their ids, so its merge ranks are its ids.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            made = json.load(file)
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}
        special = {t["content"]: t["id"] for t in made["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in made["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = list(special)
        self.token = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self.size = np.zeros(max(self.token) + 1, np.int64)
        for i, t in self.token.items():
            self.size[i] = len(t)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(t, allowed_special="all") for t in texts]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return [b"".join(map(self.token.__getitem__, x.tolist())).decode(errors="replace") for x in ids]

    def parts(self, text: str, most: int) -> list[str]:
        """``text`` halved again and again until no part has more than ``most`` characters."""
        if len(text) <= most:
            return [text]
        cut = self._cut(text, len(text) // 2)
        if not 0 < cut < len(text):
            return [text]
        return self.parts(text[:cut], most) + self.parts(text[cut:], most)

    def _cut(self, text: str, at: int) -> int:
        """The last place up to ``at`` where both sides split into words as the whole text does."""
        while at > 0:
            inside = [at - k for s in self.special for k in range(1, len(s)) if k <= at and text.startswith(s, at - k)]
            if inside:
                at = min(inside)
            elif "'" in text[at - 1 : at + 1] or (text[at - 1].isspace() and not text[at].isspace()):
                at -= 1
            else:
                break
        return at

    def join(self, left: tuple[bytes, np.ndarray], right: tuple[bytes, np.ndarray]) -> tuple[bytes, np.ndarray]:
        """The text and tokens of two neighbouring texts together."""
        (a, x), (b, y) = left, right
        starts = np.cumsum(self.size[x]) - self.size[x]
        ends = np.cumsum(self.size[y])
        reach = 4
        while True:
            i, j = max(len(x) - reach, 0), min(reach, len(y))
            while i and not _starts_well(a, starts[i]):
                i -= 1
            while j < len(y) and not _ends_well(b, ends[j - 1]):
                j += 1
            window = a[starts[i] if len(x) else 0 :] + b[: ends[j - 1] if j else 0]
            (w,) = self.encode([window.decode()])
            if (not i or w[0] == x[i]) and (j == len(y) or w[-1] == y[j - 1]):
                return a + b, np.concatenate([x[:i], w, y[j:]])
            reach *= 2


def _starts_well(text: bytes, at: int) -> bool:
    return text[at] & 0xC0 != 0x80 and text[at] != 0x27


def _ends_well(text: bytes, at: int) -> bool:
    """Whether a character ends at ``at`` that isn't white space, after which the next word would matter."""
    if text[at] & 0xC0 == 0x80:
        return False
    return not text[max(0, at - 4) : at].decode(errors="ignore")[-1:].isspace()


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def encode_texts(docs: DataFrame, tokenizer: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``(doc_id, n_tokens, token_ids)`` of every whole text; ids are little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level tokenizer file that every executor can read. Null and
    empty texts have no tokens. Repeated rows are encoded each; a null ``doc_id`` is kept.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    added = "n_tokens long, token_ids binary"

    def whole(run: pa.RecordBatch) -> dict[str, pa.Array]:
        return _columns(encoder(tokenizer).encode(column(run, "text").to_pylist()))

    short = add_columns(docs.where(F.length("text") <= leaf_chars), whole, added, keep=["doc_id"])

    def split(run: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, text in zip(column(run, "doc_id"), column(run, "text").to_pylist()):
            key = xxhash.xxh3_128_hexdigest(text.encode())
            rows += [(doc_id.as_py(), key, n, part) for n, part in enumerate(encoder(tokenizer).parts(text, leaf_chars))]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["doc_id", "key", "part", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, key string, part long, text string"
    parts = map_runs(docs.where(F.length("text") > leaf_chars), split, schema).repartition("key", "part")

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        rows = table.select(["part", "text", "token_ids"]).to_pylist()
        copies = sum(r["part"] == 0 for r in rows)  # equal rows meet here
        nodes = [(r["text"].encode(), np.frombuffer(r["token_ids"], "<u4")) for r in rows[::copies]]
        while len(nodes) > 1:
            pairs = [encoder(tokenizer).join(*nodes[i : i + 2]) for i in range(0, len(nodes) - 1, 2)]
            nodes = pairs + nodes[2 * len(pairs) :]
        found = _columns([nodes[0][1]] * copies)
        return pa.table({"doc_id": table["doc_id"][:copies]} | found)

    long = add_columns(parts, whole, added).groupBy("doc_id", "key").applyInArrow(join, f"doc_id {kind}, {added}")
    return short.unionByName(long)


def _columns(ids: list[np.ndarray]) -> dict[str, pa.Array]:
    return {"n_tokens": pa.array([len(x) for x in ids], pa.int64()), "token_ids": pa.array([x.tobytes() for x in ids], pa.binary())}


def decode_tokens(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """``tokens`` with its ``token_ids`` replaced by the ``text`` they stand for, special tokens included."""

    def decode(run: pa.RecordBatch) -> dict[str, pa.Array]:
        ids = [np.frombuffer(x or b"", "<u4") for x in column(run, "token_ids").to_pylist()]
        return {"text": pa.array(encoder(tokenizer).decode(ids), pa.string())}

    kept = [c for c in tokens.columns if c != "token_ids"]
    return add_columns(tokens, decode, "text string", text="token_ids", keep=kept)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The path of a tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of all documents' tokens and of the texts that these decode to."""
    path = tokenizer_file()
    tokens = encode_texts(read_table(spark, sf_dir, "documents"), path)
    tokens = tokens.withColumn("ids_sha256", F.sha2("token_ids", 256))
    return decode_tokens(tokens, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )
