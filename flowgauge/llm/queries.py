"""The corpus operations applied to the tables of one folder.

Each function takes the session and the folder that holds `documents`,
`benchmark` and the other corpus tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgauge.llm import languages, leaks, mixing, passages, pieces, records, secrets, similar_sets, urls
from flowgauge.llm.tables import new_folder, read_documents, small_side
from flowgauge.sources.tables import read_table

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
END_ID = 2
SITE_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, with its number of links."""
    return similar_sets.near_duplicates(read_documents(spark, folder))


def token_digests(docs: DataFrame) -> DataFrame:
    """Write `docs` as token records and give each document's place in the token stream and a checksum, as read back from the files."""
    spark = docs.sparkSession
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = new_folder(spark, "token-records")
    records.write_records(docs, folder, tokenizer, END_ID)
    index = records.read_index(spark, folder)
    starts = small_side(records.shard_starts(index), "shard-starts")
    return index.join(starts, "shard").select("doc_id", (F.col("shard_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    return token_digests(read_documents(spark, folder))


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of every document."""
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.count_pieces(read_documents(spark, folder), vocabulary)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is never learned from."""
    docs = read_documents(spark, folder)
    model = languages.learn_languages(docs.filter(~languages.held_out(F.col("doc_id"))))
    return languages.predict_languages(docs, model).select(
        "doc_id", languages.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages that an earlier one holds: what was found, where its first copy is, and the text left."""
    docs = read_documents(spark, folder)
    found = passages.repeated_passages(docs)
    return passages.remove_passages(docs, found)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, with the number of edits."""
    return leaks.find_leaks(read_documents(spark, folder), read_table(spark, folder, "benchmark"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, copied examples told apart from live-looking values."""
    return secrets.secret_report(secrets.scan_secrets(read_documents(spark, folder)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    docs = read_documents(spark, folder)
    sizes = docs.select("doc_id", "source", mixing.count_words(docs["text"]).alias("size"))
    plan = mixing.mix_sources(sizes, mixing.cycling_weights(docs, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "finish")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to take, judged by their addresses."""
    return urls.judge_urls(read_table(spark, folder, "pages"), SITE_RULES)
