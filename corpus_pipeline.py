"""Prepare a corpus for training: from raw documents to binary token records.

Each stage is a function of (spark, docs, folder) whose result is written as Parquet and
read again as the next stage's documents.  All but the last keep the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgauge.llm import languages, leaks, mixing, similar_sets
from flowgauge.llm.queries import SOURCE_WEIGHTS, token_digests
from flowgauge.llm.tables import read_documents, small_side, stored
from flowgauge.sources.tables import read_table


def with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a number for each row, as several can share an id or have none, and the name of its column.

    The numbers follow from the places of the rows in their files, so every reading of a stored table gives the same."""
    name = "_row"
    while name in {column.lower() for column in docs.columns}:
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def without(docs: DataFrame, key: str, rows: DataFrame, name: str) -> DataFrame:
    """The rows of `docs` whose `key` isn't in `rows`, less the key."""
    return docs.join(small_side(rows.distinct(), name), key, "left_anti").drop(key)


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, as they have no text or no letters.

    Without any labelled document there are no languages to tell apart, and all texts with a letter stay.
    """
    model = languages.learn_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    keyed, key = with_key(docs)
    found = languages.predict_languages(keyed.select(F.col(key).alias("doc_id"), "text"), model)
    return without(keyed, key, found.filter(F.col("lang_pred") == languages.UNKNOWN).select(F.col("doc_id").alias(key)), "unknown-language")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row, the one with the smallest id, of each class of near duplicates."""
    keyed, key = with_key(docs)
    classes = similar_sets.near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "class_id")
    rows = stored(keyed.select(F.col(key).alias("row"), "doc_id").join(classes, "row"), "row-classes")
    kept = rows.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    copies = rows.select("row").join(kept.select("row"), "row", "left_anti")
    return without(keyed, key, copies.withColumnRenamed("row", key), "copies")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    keyed, key = with_key(docs)
    leaked = leaks.find_leaks(keyed.select(F.col(key).alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return without(keyed, key, leaked.select(F.col("doc_id").alias(key)), "leaked")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have the weights wanted."""
    keyed, key = with_key(docs)
    sizes = stored(keyed.select("doc_id", "source", mixing.count_words(keyed["text"]).alias("size"), F.col(key).alias("row")), "mix-sizes")
    plan = mixing.mix_sources(sizes, mixing.cycling_weights(sizes, SOURCE_WEIGHTS), keep=["row"])
    return mixing.mixed_documents(keyed, plan.withColumnRenamed("row", key), key).drop(key)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as token records and list what was written."""
    return token_digests(docs)


STAGES = [
    ("language ID", keep_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix_to_weights),
    ("token records", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
