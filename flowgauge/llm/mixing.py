"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a seeded random order.  A document's
virtual finish time is the number of its source's words up to its end, divided
by the source's target.  All queues together have sent exactly the total budget
when the clock reaches 1, so the mix is what the globally sorted queue holds up to
that time.  A queue that runs empty before then starts over, up to `repeats` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowgauge.llm.tables import small_side, stored

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BUCKET = 20_000


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give the distinct `source` values, in code-point order with null last, the weights in turn."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source").distinct().select("source", F.get(cycle, turn % len(weights)).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Words to take from each source: `source`, `source_size`, `target`.

    `share` times all words are divided by weight.  No target exceeds `repeats`
    times its source; what it can't use goes to the others by weight.  With
    sources sorted by limit over weight, those that reach their limit come first,
    so running sums give the final division directly.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    limit, weight = F.col("source_size") * F.lit(float(repeats)), F.col("weight")
    order = Window.orderBy(limit / weight, F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * F.lit(share)
             - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum(weight).over(rest)
    levels = totals.select("source", "source_size", weight, limit.alias("limit"), level.alias("level"))
    free = F.when(F.col("level") * weight < F.col("limit"), F.col("level"))
    order = Window.orderBy(F.col("limit") / weight, F.col("source").asc_nulls_last())
    final = F.first(free, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size",
                         F.least("limit", F.coalesce(final * weight, F.col("limit"))).alias("target"))


def mix_sources(sizes: DataFrame, weights: DataFrame, share: float = 1.5, repeats: int = 2,
                seed: int = 0, keep: list[str] | None = None) -> DataFrame:
    """Decide how often each document enters the mix.

    `sizes` has `doc_id`, `source` and `size`, `weights` has `source` and a
    positive `weight`.  Adds `source_size`, `target`, `copies`, `taken` (words) and
    `finish`, the virtual time at which the first copy has been sent; rows come
    sorted by it.  The cut falls at the document that the clock's end divides:
    it is taken if at least half of it was sent, so each source ends within half a
    document of its target.

    The random order depends on `seed` and `doc_id` alone.  A null source is a source
    of its own, repeated rows are separate documents, an empty document is never
    taken, and an empty table gives an empty result.  Running sums go over hash
    buckets first and then inside each bucket, so no source is one task's work.  Columns named in `keep` pass through.
    """
    keep = keep or []
    sizes = stored(sizes.select("doc_id", "source", "size", *keep), "sizes")
    buckets = max(1, sizes.count() // ROWS_PER_BUCKET)
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = sizes.withColumns({"draw": draw, "bucket": F.pmod(draw, F.lit(buckets))})

    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
               .select("source", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("offset")))
    offsets = (offsets.join(source_targets(sizes, weights, share, repeats).withColumnRenamed("source", "_source"),
                            F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
               .withColumnsRenamed({"source": "_source", "bucket": "_bucket"}))
    rows = rows.join(small_side(offsets, "offsets"),
                     F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))

    inside = (Window.partitionBy("source", "bucket").orderBy("draw", "doc_id", "size", *keep)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("end", F.col("offset") + F.sum("size").over(inside))
    middle = F.col("end") - F.col("size") / 2
    copies = F.when(F.col("size") > 0, F.floor((F.col("target") - middle) / F.col("source_size")) + 1).otherwise(0)
    return (rows.withColumn("copies", F.greatest(F.lit(0), F.least(F.lit(repeats), copies)).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken"),
                    F.when(F.col("target") > 0, F.col("end") / F.col("target")).alias("finish"), *keep)
            .orderBy(F.col("finish").asc_nulls_last(), "doc_id"))


def mixed_documents(docs: DataFrame, plan: DataFrame, key: str) -> DataFrame:
    """The rows of `docs` that `plan` (from `mix_sources`) takes, repeated as planned, columns unchanged.

    `key` is a column of both that tells all rows apart.
    """
    chosen = plan.filter("copies > 0").select(key, F.expr("sequence(1L, copies)").alias("copies"))
    chosen = chosen.toDF(f"{key} planned", f"{key} copies")
    return (docs.join(chosen, docs[key] == chosen[f"{key} planned"])
            .select(*[docs[c] for c in docs.columns], F.explode(f"`{key} copies`").alias(f"{key} copy")).drop(f"{key} copy"))
