"""Count word pieces without building them.

A word is cut into the longest vocabulary pieces that fit, from left to right.
An automaton reads it once: a trie over the pieces' bytes, where each node
knows the node to go on from if the next byte doesn't fit (its failure link) and how
many pieces are complete by then.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "▁"
REMEMBERED_WORDS = 1_000_000


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a sentencepiece model file; `▁` marks the start of a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i).encode() for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class PieceCounter(dict):
    """Number of pieces of a word, as a mapping that remembers frequent words.

    Every single byte is a piece as well, so each word can be cut.  The
    automaton takes time in proportion to the word's length, however long it is.
    """

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self.next: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in [*(bytes([b]) for b in range(256)), *pieces]:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][byte]
            whole[node] = True
        self.fail, self.popped = self._links(whole)

    def _links(self, whole: list[bool]) -> tuple[list[int], list[int]]:
        """For each node, where reading goes on after its longest pieces are taken off, and how many those are."""
        fail, popped = [0] * len(self.next), [0] * len(self.next)
        level = [(0, child, byte) for byte, child in self.next[0].items()]
        while level:
            deeper = []
            for parent, node, byte in level:
                if whole[node]:
                    fail[node], popped[node] = 0, 1
                else:
                    rest, count = fail[parent], popped[parent]
                    while byte not in self.next[rest]:
                        rest, count = fail[rest], count + popped[rest]
                    fail[node], popped[node] = self.next[rest][byte], count
                deeper += [(node, child, b) for b, child in self.next[node].items()]
            level = deeper
        return fail, popped

    def count(self, word: bytes) -> int:
        node = pieces = 0
        for byte in word:
            while byte not in self.next[node]:
                pieces += self.popped[node]
                node = self.fail[node]
            node = self.next[node][byte]
        while node:
            pieces += self.popped[node]
            node = self.fail[node]
        return pieces

    def __missing__(self, word: str) -> int:
        pieces = self.count((START + word).encode("utf-8", "surrogatepass"))
        if len(word) <= 40:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = pieces
        return pieces


@lru_cache(maxsize=1)
def piece_counter(pieces: tuple[bytes, ...]) -> PieceCounter:
    """The counter of this Python process, kept from task to task."""
    return PieceCounter(pieces)


def count_pieces(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """`doc_id`, `n_words` and `n_pieces` of every text.

    Words are separated by white space.  A null or empty text has neither words nor pieces; repeated
    rows are counted each.  The vocabulary, a fixed list, is sent to the tasks once.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(pieces))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = piece_counter(sent.value)
        for batch in batches:
            counts = [(len(words := text.split()), sum(map(counter.__getitem__, words))) for text in batch["text"]]
            yield pd.DataFrame(counts, columns=["n_words", "n_pieces"]).assign(doc_id=batch["doc_id"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        count, "doc_id long, n_words long, n_pieces long")
