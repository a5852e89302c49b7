"""Find test items of a benchmark that leaked into documents, small edits included.

If an item occurs with at most `k` edits and is split into `k + 1` pieces, one piece
must occur unchanged.  One automaton finds all pieces of all items in a single pass over a
text; around each hit, bit-parallel edit distance (Myers) decides.  Texts are compared as
lower-case words with single spaces around them, so an item begins and ends with whole words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


WORDS = re.compile(r"\w+")
BLOCK_CHARS = 4_000_000


def plain(text: str) -> str:
    words = WORDS.findall(text.lower())
    return f" {' '.join(words)} " if words else ""


def fewest_edits(item: str, text: str) -> int:
    """Edit distance between `item` and the part of `text` most like it, by Myers' bit vectors."""
    where: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        where[char] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = full, 0, len(item)
    best = edits
    for char in text:
        match = where.get(char, 0)
        across = (((match & up) + up) ^ up) | match | down
        raised, lowered = down | (full & ~(across | up)), up & across
        edits += bool(raised & last) - bool(lowered & last)
        best = min(best, edits)
        raised, lowered = raised << 1, lowered << 1
        up = full & (lowered | ~(across | raised))
        down = full & raised & across
    return best


class ItemFinder:
    """Finds items (id and text) in texts, up to `error_rate` edits per character."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(i, item, int((len(item) - 2) * error_rate)) for i, item in ((i, plain(t)) for i, t in items) if item]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, item, budget) in enumerate(self.items):
            cuts = [len(item) * p // (budget + 1) for p in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[item[start:end]].append((n, start))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Id and fewest edits of each item in `text`."""
        text = plain(text)
        begins = defaultdict(set)
        if self.items:
            for end, (length, places) in self.pieces.iter(text):
                for n, start in places:
                    begins[n].add(end + 1 - length - start)
        for n, found in begins.items():
            item_id, item, budget = self.items[n]
            best, low, high = budget + 1, None, None
            for begin in [*sorted(found), None]:
                if low is not None and (begin is None or begin > high + 2 * budget):
                    best = min(best, fewest_edits(item, text[max(0, low - budget):high + len(item) + budget]))
                    low = None
                low, high = (begin if low is None else low), begin
            if best <= budget:
                yield item_id, best


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, as a benchmark may be of any size."""
    block, size = [], 0
    for item_id, text in items.filter("text is not null").toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def find_leaks(docs: DataFrame, items: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """`doc_id`, `item_id` and `edits` for every item that a document contains.

    `items` has `item_id` and `text`.  Items and texts that are null or have no word match nothing;
    repeated rows are reported each.  Items go to the tasks in blocks, each of which reads all documents.
    """
    docs = docs.select("doc_id", "text").filter("text is not null")

    def search(block: list[tuple[int, str]]) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            finder = ItemFinder(sent.value, error_rate)
            for batch in batches:
                rows = [(d, *hit) for d, text in zip(batch["doc_id"], batch["text"]) for hit in finder.find(text)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits"])

        return docs.mapInPandas(find, "doc_id long, item_id long, edits int")

    return reduce(DataFrame.unionByName, (search(b) for b in _blocks(items.select("item_id", "text"))))
