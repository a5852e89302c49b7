"""Remove passages that repeat across documents, by content-defined chunks and all short runs of words outside them.

A gear hash rolls over the last 32 characters.  A chunk ends at a word whose hash is smaller
than those of the `REACH` words on either side, so cuts depend on the text nearby alone: an
insertion changes the chunks around it, and a passage is cut alike wherever it stands.

A repeat is a run of at least so many words that occurred before, in order of `doc_id` and position; how words are spaced doesn't matter.
The shortest runs that are long enough are compared, each counted to the chunk it begins in.  If a chunk and the text that
its runs reach into occurred before, so did all its runs.  The runs of other chunks are compared one by one, as far as
their samples occur again: the sample of a stretch is the piece of `SAMPLE` characters with the smallest hash, so
equal stretches have equal samples.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgauge.llm.tables import stored

REACH = 16
SAMPLE = 24
LONGEST_RUN = 90
BASE = 0x9E3779B97F4A7C15
GEAR = np.array([zlib.crc32(bytes([b, 171])) for b in range(256)], np.uint32)


def gear_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of the 32 characters up to each one: every step back shifts a character's gear value by one bit."""
    rolled = GEAR[codes & 255]
    for step in (1, 2, 4, 8, 16):
        rolled = np.concatenate([rolled[:step], rolled[step:] + (rolled[:-step] << np.uint32(step))])
    return rolled


def chunk_ends(text: str) -> list[int]:
    """Where chunks end, in code points; the last one ends with the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    blank = np.append(codes <= 32, True)
    ends = np.flatnonzero(~blank[:-1] & blank[1:])
    if not len(ends):
        return [len(codes)] if len(codes) else []
    values = np.pad(gear_hashes(codes)[ends].astype(np.int64), REACH, constant_values=2**32)
    around = np.lib.stride_tricks.sliding_window_view(values, 2 * REACH + 1)
    own = around[:, REACH]
    cuts = ends[(own < around[:, :REACH].min(axis=1)) & (own <= around[:, REACH + 1:].min(axis=1))] + 1
    return [*cuts[cuts < len(codes)].tolist(), len(codes)]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def packed(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return (high.astype(np.int64) << 32) + low


def word_ends(text: str) -> np.ndarray:
    """Where each word ends, in code points; the last one ends with the text."""
    blank = np.append(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 32) <= 32
    ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    ends[-1:] = len(blank) - 1
    return ends


class WordRuns:
    """The shortest runs of words with `least` characters, one blank a word included.

    `first` and `last` number the words where a run begins and before which it ends.  There is a run from each word on and
    one up to each word, so together they cover any longer run to both its ends.
    """

    def __init__(self, text: str, least: int) -> None:
        codes = np.append(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 32).astype(np.uint64)
        blank = codes <= 32
        kept = ~blank
        kept[1:] |= kept[:-1].copy()
        self.ends = word_ends(text)
        codes = np.where(blank, np.uint64(32), codes)[kept]
        self.words = np.append(0, np.flatnonzero(codes == 32) + 1)
        powers = np.multiply.accumulate(np.full(len(codes), BASE, np.uint64))
        self.inverse = np.multiply.accumulate(np.full(len(codes) + 1, pow(BASE, -1, 2**64), np.uint64))
        self.sums = np.append(np.uint64(0), np.cumsum(mixed(codes + np.uint64(1)) * powers))
        self.least, number = least, np.arange(len(self.words))
        self.after = np.searchsorted(self.words, self.words + least)
        before = np.searchsorted(self.words, self.words - least, side="right") - 1
        onward, back = self.after < len(number), before >= 0
        runs = np.unique(np.concatenate([packed(number[onward], self.after[onward]), packed(before[back], number[back])]))
        self.first, self.last = runs >> 32, runs & 0xFFFFFFFF

    def hashes(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hashes of the characters between `starts` and `ends`, equal for equal ones."""
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def chunks(self, text: str) -> tuple[np.ndarray, ...]:
        """Chunks in which runs begin: their words, the words their runs cover, and hashes of the chunk and of the text its runs reach into."""
        cuts = np.unique(np.append(0, np.searchsorted(self.ends, chunk_ends(text), side="right")))
        bounds = np.searchsorted(self.first, cuts)
        filled = bounds[1:] > bounds[:-1]
        start, end, covered = cuts[:-1][filled], cuts[1:][filled], self.last[bounds[1:][filled] - 1]
        reach = np.minimum(self.after[end], len(self.words) - 1)
        return (packed(start, end), packed(start, covered), self.hashes(self.words[start], self.words[end]).view(np.int64),
                self.hashes(self.words[end], self.words[reach]).view(np.int64))

    def leave_out(self, chunks: np.ndarray) -> None:
        """Forget the runs that begin in these chunks."""
        chunks = np.sort(chunks)
        at = np.searchsorted(chunks >> 32, self.first, side="right") - 1
        kept = (at < 0) | (self.first >= (chunks & 0xFFFFFFFF)[at]) if len(chunks) else slice(None)
        self.first, self.last = self.first[kept], self.last[kept]

    def samples(self) -> np.ndarray:
        """The sample of each run's first `least` characters."""
        if not len(self.first):
            return np.zeros(0, np.int64)
        smallest, width, done = self.hashes(slice(0, -SAMPLE), slice(SAMPLE, None)), self.least - SAMPLE + 1, 1
        while done < width:
            step = min(done, width - done)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            done += step
        return smallest[self.words[self.first]].view(np.int64)

    def counted_samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Different samples, and 2 for those that runs too far apart to share one piece have, else 1."""
        samples = self.samples()
        values, begin = np.unique(samples, return_index=True)
        end = len(samples) - 1 - np.unique(samples[::-1], return_index=True)[1]
        starts = self.words[self.first]
        return values, 1 + (starts[end] - starts[begin] > self.least - SAMPLE)

    def candidates(self, again: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words and hash of the runs whose sample is in `again`; equal runs that overlap, as in a row of equal words, are joined to one."""
        kept = np.isin(self.samples(), again)
        first, last = self.first[kept], self.last[kept]
        values = self.hashes(self.words[first], self.words[last])
        order = np.lexsort((first, values))
        first, last, values = first[order], last[order], values[order]
        begins = np.flatnonzero(np.append(True, (values[1:] != values[:-1]) | (first[1:] >= last[:-1]))[:len(values)])
        ends = np.append(begins, len(values))[1:] - 1
        return packed(first[begins], last[ends]), values[begins].view(np.int64)


def for_each_text(texts: DataFrame, find, columns: dict[str, str]) -> DataFrame:
    """`doc_id` and `columns` (name and type), whose arrays `find` returns for a row of `texts`."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find(row) for row in batch.itertuples(index=False)]
            if found:
                yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(f[0]) for f in found]),
                                    **{name: np.concatenate(parts) for name, parts in zip(columns, zip(*found))}})

    return texts.mapInPandas(rows, ", ".join(["doc_id long", *(f"{name} {kind}" for name, kind in columns.items())]))


def later_copies(rows: DataFrame, key: list[str], place: str) -> DataFrame:
    """The rows whose `key` an earlier row has, by `doc_id` and `place`, with the first one's document as `kept_in`."""
    order = F.struct("doc_id", place)
    first = rows.groupBy(*key).agg(F.min(order).alias("first"), F.count("*").alias("times")).filter("times > 1").drop("times")
    return rows.join(first, key).filter(order != F.col("first")).withColumn("kept_in", F.col("first.doc_id")).drop("first")


def join_spans(places: np.ndarray, firsts: np.ndarray, words: int) -> tuple[list[dict], np.ndarray]:
    """Join runs that overlap; keep those of at least `words` words, and the documents that hold their first copies."""
    order = np.argsort(places)
    starts, ends = places[order] >> 32, np.maximum.accumulate(places[order] & 0xFFFFFFFF)
    begins = np.append(True, starts[1:] >= ends[:-1])
    at = np.flatnonzero(begins)
    starts, ends = starts[at], ends[np.append(at[1:], len(order)) - 1]
    long = ends - starts >= words
    return ([{"start": a, "end": b} for a, b in zip(starts[long].tolist(), ends[long].tolist())],
            np.unique(firsts[order[long[np.cumsum(begins) - 1]]]))


def repeated_passages(docs: DataFrame, words: int = 51) -> DataFrame:
    """`doc_id`, `spans` (first word of each repeat and the word after it, in order) and `kept_in` (documents with the first copies).

    Every repeated run of at least `words` words is found to both its ends; shorter ones stay.  Text that starts
    over within a few words, like a row of equal words, doesn't repeat itself.  Null
    texts and rows without an id repeat nothing; rows that share an id are one document; an empty table gives an empty result.
    """
    # Runs are compared by characters.  Words of one letter and a blank are the shortest there are.
    least = min(LONGEST_RUN, 2 * words - 1)
    if least < SAMPLE:
        raise ValueError(f"words must be {SAMPLE // 2 + 1} or more")
    texts = docs.select("doc_id", "text").filter("text is not null and doc_id is not null")
    chunks = stored(for_each_text(texts, lambda row: WordRuns(row.text, least).chunks(row.text),
                                  {"words": "long", "place": "long", "chunk": "long", "reach": "long"}), "chunks")
    copied = stored(later_copies(chunks, ["chunk", "reach"], "words").select("doc_id", "words", "place", "kept_in"), "copied-chunks")
    done = copied.groupBy("doc_id").agg(F.collect_set("words").alias("done"))

    def other_runs(row) -> WordRuns:
        runs = WordRuns(row.text, least)
        if row.done is not None:
            runs.leave_out(row.done)
        return runs

    samples = stored(for_each_text(texts.join(done, "doc_id", "left"), lambda row: other_runs(row).counted_samples(),
                                   {"sample": "long", "times": "int"}), "samples")
    again = samples.groupBy("sample").agg(F.sum("times").alias("times")).filter("times > 1").select("sample")
    again = samples.join(again, "sample").groupBy("doc_id").agg(F.collect_set("sample").alias("again")).join(done, "doc_id", "left")
    runs = stored(for_each_text(texts.join(again, "doc_id"), lambda row: other_runs(row).candidates(row.again),
                                {"place": "long", "run": "long"}), "word-runs")
    repeats = copied.select("doc_id", "place", "kept_in").unionByName(later_copies(runs, ["run"], "place").drop("run"))

    @F.pandas_udf("spans array<struct<start:int,end:int>>, kept_in array<long>")
    def joined(places: pd.Series, firsts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([join_spans(*own, words) for own in zip(places, firsts)], columns=["spans", "kept_in"])

    return (repeats.groupBy("doc_id").agg(F.collect_list(F.struct("place", "kept_in")).alias("found"))
            .select("doc_id", joined("found.place", "found.kept_in").alias("found")).select("doc_id", "found.*").filter(F.size("spans") > 0))


def remove_passages(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents in `found`, as there, with `text` less the passages found."""
    @F.pandas_udf("string")
    def remaining(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, removed in zip(texts, spans):
            ends = [0, *word_ends(text).tolist()]
            starts = [0, *(ends[s["end"]] for s in removed)]
            out.append("".join(text[a:b] for a, b in zip(starts, [*(ends[s["start"]] for s in removed), len(text)])))
        return pd.Series(out)

    return docs.select("doc_id", "text").join(found, "doc_id").withColumn("text", remaining("text", "spans"))
