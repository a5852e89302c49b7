"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors are rounded to whole numbers, and scores are exact inner products.  They are summed without multiplying
("four Russians"): for each eight dimensions of an anchor a table holds the sums of all 256 subsets.  The rows'
numbers are cut into bit planes, of which eight dimensions make a byte.  Each byte looks up a sum, and sums of
higher planes are shifted before the lower ones are added.

Anchors meet all rows in blocks, so no task holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.llm.tables import stored

ANCHORS_A_BLOCK = 2048
ROWS_A_BLOCK = 8192
AT_ONCE = 512
# Larger numbers are cut down to this, so that scores of up to 512 dimensions fit in 64 bits.
LARGEST = 2 ** 26
NONE = -2 ** 62


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight dimensions, the sum of every subset of them, by anchor: groups x 256 x anchors."""
    groups = -(-anchors.shape[1] // 8)
    columns = np.zeros((groups * 8, len(anchors)), np.int64)
    columns[:anchors.shape[1]] = anchors.T
    sums = np.zeros((groups, 256, len(anchors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + columns[bit::8, None]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """The rows' numbers in two's complement, plane by plane from the sign down: planes x groups x rows, a byte each."""
    planes = int(np.abs(rows).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((rows >> plane & 1).astype(np.uint8), axis=1, bitorder="little").T
                     for plane in range(planes - 1, -1, -1)])


def look_up_scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products, rows x anchors."""
    total = np.zeros((planes.shape[2], sums.shape[2]), np.int64)
    found = np.empty_like(total)
    for number, plane in enumerate(planes):
        total <<= 1
        for group, own in zip(sums, plane):
            np.take(group, own, axis=0, out=found, mode="clip")
            if number == 0:  # the sign's plane counts negative
                total -= found
            else:
                total += found
    return total


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def best_of_block(anchors: pd.DataFrame, rows: pd.DataFrame, same_label: bool, keep: int) -> Iterator[pd.DataFrame]:
    """The `keep` best rows of a block for every anchor and each of its ceilings, none with a score above the ceiling."""
    rows = rows.sort_values("vec_id")
    width = max(anchors["vector"].map(len).max(), rows["vector"].map(len).max())
    numbers, ids, labels = _matrix(rows["vector"], width), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    for first in range(0, len(anchors), AT_ONCE):
        some = anchors.iloc[first:first + AT_ONCE]
        sums, own_ids, own_labels = subset_sums(_matrix(some["vector"], width)), some["vec_id"].to_numpy(), some["label"].to_numpy()
        ceilings = np.full((some["ceilings"].map(len).max(), len(some)), NONE)
        for column, own in enumerate(some["ceilings"]):
            ceilings[:len(own), column] = own
        scores = np.full((len(ceilings), len(some), keep), NONE)
        found = np.zeros(scores.shape, np.int64)
        for start in range(0, len(rows), AT_ONCE):
            part = slice(start, start + AT_ONCE)
            block = np.ascontiguousarray(look_up_scores(sums, bit_planes(numbers[part])).T)
            fits = ((own_labels[:, None] == labels[None, part]) == same_label) & (own_ids[:, None] != ids[None, part])
            block[~fits] = NONE
            for n, ceiling in enumerate(ceilings):
                below = np.where(block <= ceiling[:, None], block, NONE)
                better = np.flatnonzero(below.max(axis=1) > scores[n, :, -1])
                # Earlier rows come first and have smaller ids, so a stable sort settles ties.
                both = np.hstack([scores[n, better], below[better]])
                both_ids = np.hstack([found[n, better], np.broadcast_to(ids[part], (len(better), len(ids[part])))])
                order = np.argsort(-both, axis=1, kind="stable")[:, :keep]
                scores[n, better], found[n, better] = np.take_along_axis(both, order, 1), np.take_along_axis(both_ids, order, 1)
        n, anchor, place = np.nonzero(scores != NONE)
        yield pd.DataFrame({"anchor_id": own_ids[anchor], "ceiling": n, "vec_id": found[n, anchor, place], "score": scores[n, anchor, place]})


def best_rows(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], same_label: bool, keep: int) -> DataFrame:
    """For each anchor and place in its `ceilings`: the `keep` best rows, by `score`, ties by `vec_id`, ranked from 1.

    Every block of anchors is joined with every block of rows; each pair of blocks gives its own best, from which the
    best of all are taken."""
    anchor_blocks, row_blocks = blocks
    own = F.pmod(F.xxhash64("vec_id"), F.lit(anchor_blocks))
    other = F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks))
    sent = anchors.select("*", own.alias("a"), F.expr(f"explode(sequence(0L, {row_blocks - 1}L)) AS r"))
    met = rows.select("*", other.alias("r"), F.expr(f"explode(sequence(0L, {anchor_blocks - 1}L)) AS a"))

    def score(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        parts = best_of_block(some, others, same_label, keep) if len(some) and len(others) else ()
        return pd.concat([pd.DataFrame({"anchor_id": [], "ceiling": [], "vec_id": [], "score": []}, dtype="int64"), *parts])

    sent, met = sent.toDF(*sent.columns), met.toDF(*met.columns)
    found = sent.groupBy("a", "r").cogroup(met.groupBy("a", "r")).applyInPandas(score, "anchor_id long, ceiling int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "ceiling").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: float = 256.0) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score at most as high and at least `least_percent` of it.

    `rows` has `vec_id`, `label` and `embedding`; `is_anchor` picks anchors by these columns.  Components become
    floor(`scale` x component).  Rows without id, label or embedding, or with a component that is null or not
    finite, take no part.  A shorter vector counts as filled up with zeros.  Of several anchors with one id the least is
    taken; other repeated rows take part each.  Ties go to the smaller id.  Anchors without positives or fitting negatives
    give no row.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    number = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    usable = (rows.filter("vec_id is not null and label is not null and embedding is not null").filter(~bad)
              .select("vec_id", "label", F.transform("embedding", number).alias("vector"), is_anchor.alias("is_anchor")))
    usable = stored(usable, "rounded-vectors")
    anchors = (usable.filter("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own"))
               .select("vec_id", "own.label", "own.vector"))
    usable = usable.drop("is_anchor")
    blocks = (max(1, -(-anchors.count() // ANCHORS_A_BLOCK)), max(1, -(-usable.count() // ROWS_A_BLOCK)))

    highest = anchors.withColumn("ceilings", F.array(F.lit(2 ** 63 - 1)))
    near = stored(best_rows(highest, usable, blocks, True, positives).filter("score >= 0"), "positives")
    near = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score"))).alias("near"))
    near = near.withColumnRenamed("anchor_id", "vec_id")
    ceilings = anchors.join(near.select("vec_id", F.col("near.score").alias("ceilings")), "vec_id")
    found = best_rows(ceilings, usable, blocks, False, negatives).withColumnRenamed("vec_id", "negative_id")
    return (found.join(near.withColumnRenamed("vec_id", "anchor_id"), "anchor_id")
            .select("anchor_id", F.get("near", F.col("ceiling"))["id"].alias("positive_id"), F.col("rank").cast("int").alias("rank"), "negative_id",
                    F.get("near", F.col("ceiling"))["score"].alias("positive_score"), F.col("score").alias("negative_score"))
            .filter(F.col("positive_score") * least_percent <= F.col("negative_score") * 100))
