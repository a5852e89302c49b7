"""Group near-duplicate documents with a Jaccard join on runs of words (chosen-path join).

A document is the set of its runs of `WIDTH` words.  In each of several runs, all sets are split by a
sampled token that similar sets tend to share: the run's MinHash.  Buckets that are still crowded are split
again by further sampled tokens.  Inside the buckets every pair is compared exactly.  The number of runs
follows from the recall wanted for pairs right at the threshold.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgauge.llm.components import connected_groups
from flowgauge.llm.tables import stored

WIDTH = 5
THRESHOLD = 0.8
RECALL = 0.999
SPLITS = 2
TOKENS = 32
CROWDED = 400
FACTORS = np.random.RandomState(7).randint(1, 2**62, TOKENS, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def runs_needed(threshold: float, recall: float) -> int:
    """Runs until a pair at the threshold has met with probability `recall`.

    It stays together in a run's first split with probability `threshold`, and in each further one if either of
    two sampled tokens is shared.
    """
    together = threshold * (1 - (1 - threshold) ** 2) ** SPLITS
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def word_runs(text: str) -> np.ndarray:
    """Sorted distinct hashes of all runs of `WIDTH` words; a shorter text is one run, one without words has none."""
    words = text.encode("utf-8", "surrogatepass").split()
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    count = max(1, len(hashes) - WIDTH + 1) if len(hashes) else 0
    runs = np.zeros(count, np.uint64)
    for i in range(min(WIDTH, len(hashes))):
        runs = (runs ^ hashes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique((runs >> np.uint64(32)).astype(np.uint32))


def describe_sets(docs: DataFrame) -> DataFrame:
    """`doc_id`, `digest` of the document's set (null for a text without words) and its `tokens` (MinHashes)."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digests, tokens = [], []
            for text in batch["text"]:
                runs = word_runs(text)
                digests.append(blake2b(runs.tobytes(), digest_size=16).digest() if len(runs) else None)
                mixed = (runs.astype(np.uint64) + np.uint64(1))[:, None] * FACTORS
                mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
                tokens.append((mixed >> np.uint64(33)).astype(np.int32).min(axis=0) if len(runs) else None)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "digest": digests, "tokens": tokens})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        describe, "doc_id long, digest binary, tokens array<int>")


def split_into_buckets(sets: DataFrame, runs: int) -> DataFrame:
    """`node` and `bucket` for every bucket of at least two sets.

    `sets` has `node` and `tokens`.  Several buckets with the same members count as one.
    """
    paths = sets.select("node", F.explode(F.transform(F.slice("tokens", 1, runs), lambda t, i: F.xxhash64(i, t))).alias("bucket"))
    buckets = None
    for split in range(SPLITS + 1):
        paths = stored(paths, "paths")
        members = F.bit_xor(F.xxhash64("node", F.lit(1))), F.bit_xor(F.xxhash64("node", F.lit(2)))
        sizes = paths.groupBy("bucket").agg(F.count("*").alias("size"), members[0].alias("a"), members[1].alias("b")).filter("size > 1")
        sizes = stored(sizes.groupBy("size", "a", "b").agg(F.min("bucket").alias("bucket")), "bucket-sizes")
        final = sizes if split == SPLITS else sizes.filter(F.col("size") <= CROWDED)
        ready = paths.join(final.select("bucket", "size"), "bucket")
        buckets = ready if buckets is None else buckets.unionByName(ready)
        if split < SPLITS:
            crowded = paths.join(sizes.filter(F.col("size") > CROWDED).select("bucket"), "bucket").join(sets, "node")
            sampled = F.transform(F.array(F.lit(0), F.lit(1)), lambda n: F.xxhash64(
                "bucket", F.get("tokens", F.pmod(F.xxhash64("bucket", n), F.lit(TOKENS)).cast("int")), n))
            paths = crowded.select("node", F.explode(F.array_distinct(sampled)).alias("bucket"))
    return buckets


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts > 1
    kept = common[element]
    owner, element = owner[kept], (np.cumsum(common) - 1)[element[kept]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    for low in range(0, int(common.sum()), 4096):
        start, end = np.searchsorted(element, (low, low + 4096))
        block = np.zeros((len(sets), 4096), np.float32)
        block[owner[start:end], element[start:end] - low] = 1
        shared += block @ block.T
    return shared


def compare_bucket(bucket: int, nodes: np.ndarray, parts: np.ndarray | None, sets: list[np.ndarray],
                   buckets: list[np.ndarray], threshold: float) -> pd.DataFrame:
    """Links inside one bucket: for each linked node its number of new `links` and the smallest node it hangs together with.

    A pair that shares several buckets is counted in the lowest of them only.  With `parts`, only
    pairs of nodes from different parts are compared.
    """
    sizes = np.array([len(s) for s in sets], np.float32)
    shared = shared_counts(sets)
    similar = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
    np.fill_diagonal(similar, False)
    if parts is not None:
        similar &= parts[:, None] != parts[None, :]
    linked = np.flatnonzero(similar.any(axis=1))
    if not len(linked):
        return pd.DataFrame({"node": [], "root": [], "links": []}).astype("int64")
    similar, nodes = similar[np.ix_(linked, linked)], nodes[linked]
    earlier = [buckets[i][buckets[i] < bucket] for i in linked]
    new = similar & (shared_counts(earlier) == 0) if any(map(len, earlier)) else similar
    roots = nodes
    while True:
        lower = np.minimum(roots, np.where(similar, roots[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == roots).all():
            return pd.DataFrame({"node": nodes, "root": roots, "links": new.sum(axis=1)})
        roots = lower


def find_links(docs: DataFrame, buckets: DataFrame, threshold: float) -> DataFrame:
    """Compare all pairs within each bucket: `node`, `root`, `links`, possibly several rows a node.

    A bucket larger than `CROWDED` is compared in pairs of parts, each its own task's work.
    """
    parts = F.ceil(F.col("size") / CROWDED).cast("int")
    placed = buckets.select("node", F.struct("bucket", parts.alias("parts")).alias("place"))
    per_node = placed.groupBy("node").agg(F.collect_list("place").alias("places"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["doc_id"], "places": batch["places"],
                                "runs": [word_runs(t).tobytes() for t in batch["text"]]})

    sets = (docs.select("doc_id", "text").join(per_node, F.col("doc_id") == F.col("node")).select("doc_id", "text", "places")
            .mapInPandas(describe, "node long, places array<struct<bucket:long,parts:int>>, runs binary"))
    part = F.pmod(F.xxhash64("node", F.lit(3)), F.col("place.parts")).cast("int")
    rows = (sets.select("node", "runs", F.transform("places", lambda p: p["bucket"]).alias("buckets"), F.explode("places").alias("place"))
            .withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("place.parts") - 1)))
            .select("node", "runs", "buckets", F.col("place.bucket").alias("bucket"), "part",
                    F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        across = group["low"].iloc[0] != group["high"].iloc[0]
        return compare_bucket(group["bucket"].iloc[0], group["node"].to_numpy(), group["part"].to_numpy() if across else None,
                              [np.frombuffer(r, np.uint32) for r in group["runs"]], list(group["buckets"]), threshold)

    return rows.groupBy("bucket", "low", "high").applyInPandas(compare, "node long, root long, links long")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """`doc_id`, `class_id`, `n_links` and `n_copies` of every row.

    A class is a group of documents connected by links of Jaccard similarity `threshold` or more; its id is its smallest
    `doc_id`.  `n_links` counts the different sets a document's own set is similar to, `n_copies` the other rows
    with the very same set.  Copies are collapsed before the join and take part as one.

    A null text or one without words is in a class of its own.  A null `doc_id` takes part only as a copy of another row.
    """
    sets = stored(describe_sets(docs), "sets")
    groups = (sets.filter("digest is not null").groupBy("digest")
              .agg(F.min("doc_id").alias("node"), F.count("*").alias("rows"), F.first("tokens").alias("tokens")))
    groups = stored(groups, "set-groups")
    buckets = split_into_buckets(groups.filter("node is not null").select("node", "tokens"), runs_needed(threshold, recall))
    found = stored(find_links(docs, buckets, threshold), "found-links")
    roots = connected_groups(found)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (groups.select("digest", "node", "rows").join(links, "node", "left").join(roots, "node", "left")
               .select("digest", F.coalesce("root", "node").alias("class"), F.coalesce("links", F.lit(0)).alias("links"), "rows"))
    return (sets.select("doc_id", "digest").join(classes, "digest", "left")
            .select("doc_id", F.coalesce("class", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce(F.col("rows") - 1, F.lit(0)).alias("n_copies")))
