"""Aligning the tokens of two tokenizers, by products of sparse token-byte incidence matrices.

Each tokenizer cuts the same bytes in its own way. A matrix with a row for each token and a column for
each byte says which bytes a token covers; the product of one tokenizer's matrix with the other's
transpose has an entry wherever two tokens overlap. Where both cut at the same byte a group of tokens
ends. Matrices of tokens and groups link all tokens that share a group in the same way; as all tokens
of a group have the same partners, such links are kept as one row for each group and only counted.

Both tokenizers treat a word that follows a single space as if it stood alone, so each different word of
a few megabytes of text is encoded and aligned once. How often two token ids meet is counted over the
whole corpus: chunks of documents send the pairs that they hold, each once, and get the counts back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.bpe import encoder, tokenizer_file
from emporium.llm.sparse import Rows, in_rows
from emporium.llm.text import add_columns, bounded_batches, column, hash_spans, runs, utf8
from emporium.operators.ranking import materialize
from emporium.sources.tables import read_table

#: Last bytes of white space beyond ASCII and of the sign that stands for a space in pieces.
_WIDE_SPACE = [0xC285, 0xC2A0, 0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080, 0xE29681]


class Side:
    """One tokenizer: the ids of texts that each begin with a space, and the bytes of its tokens."""

    def __init__(self, token: dict[int, bytes]) -> None:
        self.ids = max(token) + 1
        self.size = np.zeros(self.ids, np.int64)
        self.size[list(token)] = [len(t) for t in token.values()]
        self.start = np.concatenate([[0], np.cumsum(self.size)])
        self.data = np.frombuffer(b"".join(token.get(i, b"") for i in range(self.ids)), np.uint8)

    def read(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens together."""
        size = self.size[ids]
        return self.data[np.arange(size.sum()) + np.repeat(self.start[ids] - np.cumsum(size) + size, size)]


class ByteLevel(Side):
    """A byte-level tokenizer file."""

    def __init__(self, path: str) -> None:
        made = encoder(path)
        self.encoding = made.encoding
        super().__init__(made.token)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each text has."""
        # Texts follow each other without loss, unless one ends in white space, which would join the next one's.
        alone = np.array([t[-1].isspace() for t in texts], bool)
        together = self.encoding.encode_ordinary("".join(t for t, a in zip(texts, alone) if not a))
        own = [self.encoding.encode_ordinary(t) for t, a in zip(texts, alone) if a]
        bytes_of = np.array([len(t.encode()) for t in texts], np.int64)
        ids = np.array(together, np.int64)
        ends = np.searchsorted(np.cumsum(self.size[ids]), np.cumsum(bytes_of[~alone])) + 1
        n = np.zeros(len(texts), np.int64)
        n[~alone], n[alone] = np.diff(ends, prepend=0), [len(x) for x in own]
        where = np.cumsum(n) - n
        out = np.zeros(n.sum(), np.int64)
        main = np.repeat(~alone, n)
        out[main] = ids
        for k, x in zip(np.flatnonzero(alone), own):
            out[where[k] : where[k] + n[k]] = x
        return out, n


class Pieces(Side):
    """A sentence-piece model, which puts a space before each text by itself."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        token = {}
        for i in range(self.model.vocab_size()):
            piece = self.model.id_to_piece(i)
            token[i] = bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
        super().__init__(token)
        #: Words can be encoded alone if no piece reaches over the space between two words.
        self.splits = not any(" " in t.decode(errors="replace").lstrip(" ") for t in token.values())

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.model.encode([t[1:] for t in texts], num_threads=1)
        n = np.array([len(x) for x in ids], np.int64)
        return np.fromiter((i for x in ids for i in x), np.int64, n.sum()), n


@lru_cache(maxsize=2)
def _pair(a: str, b: str) -> tuple[ByteLevel, Pieces, list[np.ndarray]]:
    """Both tokenizers, and their ids as text with each of four separators after it."""
    sides = ByteLevel(a), Pieces(b)
    return *sides, [np.array([f"{i}{end}" for end in ",|;\n" for i in range(s.ids)], object) for s in sides]


@dataclass
class Aligned:
    """The words of some texts and the alignment of each different word."""

    text: np.ndarray  #: of each word occurrence
    word: np.ndarray  #: which different word it is
    texts: int
    whole: np.ndarray  #: texts whose tokens are their bytes on both sides
    counts: np.ndarray  #: tokens of both sides, groups, links and links by groups, for each different word
    links: Rows  #: different words by pairs of token ids
    pair: np.ndarray  #: the pair of ids behind each column of ``links``
    groups: list[str]

    def totals(self) -> np.ndarray:
        """The counts of each text."""
        return np.stack([np.bincount(self.text, c[self.word], self.texts).astype(np.int64) for c in self.counts])

    def written(self) -> list[str]:
        """Each text's groups, as ``a1,a2|b1;a3|b2``."""
        names = np.array(self.groups, object)[self.word] if len(self.groups) else np.zeros(0, object)
        first = np.searchsorted(self.text, np.arange(self.texts + 1))
        return [";".join(names[i:j].tolist()) for i, j in zip(first[:-1], first[1:])]


def align_run(texts: pa.Array, a: str, b: str) -> Aligned:
    """Align both tokenizers on each text with a space before it. Texts that a side can't give back have no words."""
    left, right, names = _pair(a, b)
    data, offsets = utf8(pc.binary_join_element_wise("", pc.fill_null(texts, ""), " "))
    start = _word_starts(data, offsets) if right.splits else offsets[:-1][np.diff(offsets) > 1]
    text = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(np.append(start[1:], len(data))[: len(start)], offsets[text + 1])
    _, first, word = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
    flat = data.tobytes()
    words = [flat[i:j].decode() for i, j in zip(start[first].tolist(), end[first].tolist())]
    length = (end - start)[first]

    sides = [s.encode(words) if words else (np.zeros(0, np.int64), np.zeros(0, np.int64)) for s in (left, right)]
    good = np.ones(len(words), bool)
    for s, (ids, n) in zip((left, right), sides):
        good &= _gives_back(s, ids, n, data, start[first], length)
    whole = np.bincount(text, ~good[word], len(texts)) == 0
    held = whole[text]
    (x, nx), (y, ny) = [(ids[np.repeat(good, n)], np.where(good, n, 0)) for ids, n in sides]
    ends_x, ends_y = np.cumsum(left.size[x]), np.cumsum(right.size[y])
    total = int(ends_x[-1]) if len(x) else 0

    # Tokens by bytes on one side, bytes by tokens on the other: entries of the product are overlaps.
    covers = Rows.of(np.append(0, ends_x), np.arange(total), total)
    covered = Rows.of(np.arange(total + 1), np.repeat(np.arange(len(y)), right.size[y]), len(y))
    overlap = covers @ covered
    pair, column_of = np.unique(x[overlap.row] * right.ids + y[overlap.column], return_inverse=True)
    word_x, word_y = np.repeat(np.arange(len(words)), nx), np.repeat(np.arange(len(words)), ny)
    link_word = word_x[overlap.row]
    links = in_rows(link_word, column_of, len(words), len(pair))

    cuts = np.intersect1d(ends_x, ends_y, assume_unique=True)
    group_x, group_y = np.searchsorted(cuts, ends_x), np.searchsorted(cuts, ends_y)
    # Each token of one side is in one group, so its row of the group product is that group's row of the other side.
    shared = Rows.of(np.searchsorted(group_y, np.arange(len(cuts) + 1)), np.arange(len(y)), len(y)).sizes[group_x]
    group_word = word_x[np.searchsorted(group_x, np.arange(len(cuts)))] if len(cuts) else np.zeros(0, np.int64)
    many = len(words)
    counts = [nx, ny, np.bincount(group_word, minlength=many), np.bincount(link_word, minlength=many), np.bincount(word_x, shared, many)]
    written = _written(names, (x, group_x), (y, group_y), group_word) if len(x) else []
    groups = np.full(many, "", object)
    groups[good] = written
    return Aligned(text[held], word[held], len(texts), whole, np.stack(counts), links, pair, groups.tolist())


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Spaces that begin a text or follow anything but white space: no token of either side reaches over these.

    A space that ends its text stays with the word before it, because pieces can't encode it alone.
    """
    wide = np.zeros(len(data) + 3, np.int64)
    wide[3:] = data
    before = wide[2:-1]
    after_space = (before == 0x20) | ((before >= 0x09) & (before <= 0x0D))
    far = np.flatnonzero((data == 0x20) & (before >= 0x80))
    two = wide[far + 1] << 8 | before[far]
    after_space[far] = np.isin(two, _WIDE_SPACE) | np.isin(wide[far] << 16 | two, _WIDE_SPACE)
    begins = (data == 0x20) & ~after_space
    begins[offsets[1:] - 1] = False
    begins[offsets[:-1][np.diff(offsets) > 1]] = True
    return np.flatnonzero(begins)


def _gives_back(side: Side, ids: np.ndarray, n: np.ndarray, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the tokens of each word, ``n`` of them, are the word's bytes."""
    word = np.repeat(np.arange(len(n)), n)
    same = np.bincount(word, side.size[ids], len(n)) == length
    found = side.read(ids[same[word]])
    size = length[same]
    wanted = data[np.arange(size.sum()) + np.repeat(start[same] - np.cumsum(size) + size, size)]
    wrong = np.repeat(np.flatnonzero(same), size)[found != wanted]
    same[wrong] = False
    return same


def _written(names: list[np.ndarray], left: tuple, right: tuple, group_word: np.ndarray) -> list[str]:
    """The groups of each word: ids of both sides in order, with what follows each id."""
    (x, gx), (y, gy) = left, right
    groups = len(group_word)
    last_x, last_y = np.append(gx[1:] != gx[:-1], True), np.append(gy[1:] != gy[:-1], True)
    ends_word = np.append(group_word[1:] != group_word[:-1], True)
    follow_y = np.where(last_y, 2 + ends_word[gy], 0)
    order = np.empty(len(x) + len(y), object)
    order[np.arange(len(x)) + np.searchsorted(gy, np.arange(groups))[gx]] = names[0][x + last_x * (len(names[0]) // 4)]
    order[np.arange(len(y)) + np.searchsorted(gx, np.arange(groups), "right")[gy]] = names[1][y + follow_y * (len(names[1]) // 4)]
    return "".join(order.tolist()).split("\n")[:-1]


def token_groups(docs: DataFrame, a: str, b: str) -> DataFrame:
    """``docs`` with ``groups``: the smallest runs of tokens that both tokenizers end at the same byte.

    They read ``a1,a2|b1;a3|b2,b3``: ids of the byte-level tokenizer in file ``a``, then those of the sentence-piece
    model in file ``b``. A text without tokens, as told for ``align_tokens``, has an empty string.
    """

    def write(run: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"groups": pa.array(align_run(column(run, "text"), a, b).written(), pa.string())}

    return add_columns(docs, write, "groups string")


def align_tokens(docs: DataFrame, a: str, b: str) -> DataFrame:
    """How the tokens of two tokenizers meet in each whole text of ``docs(doc_id, text)``.

    Columns: ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links`` (overlapping pairs of tokens),
    ``n_group_links`` (pairs that share a group), ``n_best`` (links whose pair of ids is found in as many documents as
    any pair with that id of ``a``), ``count_sum`` (those numbers of documents, added up over all links), and
    ``groups_sha256``, the digest of ``token_groups``, or '' for a text without tokens.

    Null and empty texts have no tokens, and neither have texts that either tokenizer doesn't give back byte for
    byte. Repeated rows count as documents of their own. Very long texts are aligned whole, in one task each.
    """
    bounded_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for run in runs(batch):
                chunk += 1
                yield _chunk(chunk, column(run, "doc_id"), align_run(column(run, "text"), a, b))

    schema = f"chunk long, doc_id array<{kind}>, digest array<string>, totals binary, sizes binary, place binary, times binary, pair array<long>, docs array<long>"
    chunks = materialize(docs.select("doc_id", "text").mapInArrow(read, schema))

    held = chunks.select("chunk", F.explode(F.arrays_zip("pair", "docs")).alias("p")).select("chunk", "p.pair", "p.docs")
    ids_b = _pair(a, b)[1].ids
    known = materialize(held.groupBy("pair").agg(F.sum("docs").alias("n")).withColumn("a", F.expr(f"pair div {ids_b}")))
    known = known.join(known.groupBy("a").agg(F.max("n").alias("most")), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    answer = held.select("chunk", "pair").join(known, "pair").groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("pair", "n", "best"))).alias("known"))
    told = chunks.drop("pair", "docs").join(answer, "chunk", "left")
    told = told.select("*", F.col("known.n").alias("n"), F.col("known.best").alias("best")).drop("known")
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_group_links", "n_best", "count_sum"]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                sizes, place, times = (np.frombuffer(column(row, c)[0].as_py(), "<u4").astype(np.int64) for c in ("sizes", "place", "times"))
                ends = np.append(0, np.cumsum(sizes))
                found = list(np.frombuffer(column(row, "totals")[0].as_py(), np.int64).reshape(5, -1))
                for value in ("best", "n"):
                    sums = np.append(0, np.cumsum(times * column(row, value).flatten().to_numpy(zero_copy_only=False)[place]))
                    found.append(sums[ends[1:]] - sums[ends[:-1]])
                arrays = [column(row, "doc_id").flatten(), *map(pa.array, found), column(row, "digest").flatten()]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *counts, "groups_sha256"])

    return told.mapInArrow(finish, f"doc_id {kind}, {', '.join(c + ' long' for c in counts)}, groups_sha256 string")


def _chunk(chunk: int, ids: pa.Array, found: Aligned) -> pa.RecordBatch:
    """One row with the documents of a run: what is known of each, and the pairs of token ids that it links."""
    digests = [sha256(g.encode()).hexdigest() if g else "" for g in found.written()]
    held = in_rows(found.text, found.word, len(ids), len(found.groups)) @ found.links
    packed = [held.sizes, held.column, held.value]
    lists = [found.pair, np.bincount(held.column, minlength=len(found.pair))]
    arrays = [pa.array([chunk]), _list(ids), _list(pa.array(digests, pa.string())), pa.array([found.totals().tobytes()])]
    arrays += [pa.array([x.astype("<u4").tobytes()]) for x in packed] + [_list(pa.array(x, pa.int64())) for x in lists]
    return pa.RecordBatch.from_arrays(arrays, ["chunk", "doc_id", "digest", "totals", "sizes", "place", "times", "pair", "docs"])


def _list(values: pa.Array) -> pa.Array:
    """One row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level tokenizer and a sentence-piece model cut every document."""
    docs = read_table(spark, sf_dir, "documents")
    return align_tokens(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
