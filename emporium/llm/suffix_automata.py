"""Removing repeated passages of words, through suffix automata of reference text.

Reference sections (see ``passages``) are indexed by suffix automata of bounded size, with the number
of places where each run of words occurs. Sections stream through the automaton of their shard: after
each word it stands at the longest matches that end there, and where one of at least the threshold's
length occurs in two places or more, the passage repeats. Maximal spans of such passages are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.passages import CHUNK_BYTES, Search, Units, remove_repeats
from emporium.llm.text import window_hashes, words
from emporium.sources.tables import read_table

LEAST_WORDS = 35
PIECE_WORDS = 8


class CountingAutomaton:
    """A generalised suffix automaton; ``times`` tells in how many places a state's runs occur."""

    def __init__(self, texts: list[list[int]], weights: list[int]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size, self.times = [-1], [0], [0]
        for text, weight in zip(texts, weights):
            last = 0
            for token in text:
                last = self._extend(last, token)
                self.times[last] += weight
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True):
            self.times[self.link[state]] += self.times[state]

    def _state(self, size: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.size.append(size)
        self.times.append(0)
        return len(self.size) - 1

    def _extend(self, last: int, token: int) -> int:
        """The state for the text read so far and ``token``."""
        known = self.next[last].get(token)
        if known is not None:
            return self._exact(last, known, token)
        new = self._state(self.size[last] + 1, 0, {})
        while last >= 0 and token not in self.next[last]:
            self.next[last][token] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._exact(last, self.next[last][token], token)
        return new

    def _exact(self, before: int, state: int, token: int) -> int:
        """The state whose longest run is that of ``before`` and ``token``, split off if need be."""
        if self.size[state] == self.size[before] + 1:
            return state
        short = self._state(self.size[before] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = short
        while before >= 0 and self.next[before].get(token) == state:
            self.next[before][token] = short
            before = self.link[before]
        return short

    def repeats(self, text: list[int], length: int) -> int:
        """A bit for each place of ``text`` where ``length`` tokens start that occur in two places or more."""
        state = bits = 0
        for at, token in enumerate(text, 1 - length):
            state = self.next[state][token]
            while self.size[self.link[state]] >= length:
                state = self.link[state]
            if at >= 0 and self.times[state] > 1:
                bits |= 1 << at
        return bits


def repeated_runs(length: int):
    """An index that marks runs of ``length`` words which occur in two places or more."""

    def index(sections: list[bytes], owner: np.ndarray, times: np.ndarray) -> np.ndarray:
        texts = [np.frombuffer(x, np.uint32).tolist() for x in sections]
        automaton = CountingAutomaton(texts, times.tolist())
        return np.array([automaton.repeats(t, length) for t in texts], np.uint64)

    return index


def remove_repeated_passages(docs: DataFrame, length: int = LEAST_WORDS, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for each row of ``docs(doc_id, text)``.

    Removed is every word inside a run of ``length`` words (9 to 35) that starts in two places or more, in
    one document or several; ``kept`` are the other words, joined by spaces. Words are runs of anything but
    ASCII white space. Null and blank texts have none. Repeated rows are documents of their own.
    """

    def read(texts: pa.Array) -> Units:
        w = words(texts)
        piece = window_hashes(w.hash, PIECE_WORDS)
        return Units(np.ascontiguousarray(w.hash.astype(np.uint32)).view(np.uint8), 4, w.first, piece)

    def result(rows: pa.Table, u: Units, covered: np.ndarray) -> pa.Table:
        w = words(rows["text"])
        kept = []
        for a, b in zip(w.first[:-1], w.first[1:]):
            at = np.flatnonzero(~covered[a:b]) + a
            kept.append(b" ".join(w.data[i:j].tobytes() for i, j in zip(w.start[at], w.end[at])).decode())
        total = np.concatenate([[0], np.cumsum(covered)])
        removed = total[w.first[1:]] - total[w.first[:-1]]
        return pa.table({"doc_id": rows["doc_id"], "n_words": w.counts, "n_removed": removed, "kept": pa.array(kept, pa.string())})

    search = Search(read, length, PIECE_WORDS, repeated_runs(length), by_owner=False)
    return remove_repeats(docs, search, result, "doc_id long, n_words long, n_removed long, kept string", chunk_bytes)


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document outside of 35-word passages that occur more than once."""
    found = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
