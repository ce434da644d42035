"""Prepares a corpus for training: filters, deduplicates, masks and tokenises documents.

Each stage takes the documents that its predecessor kept, as a table with the columns of
``documents``, and the folder that holds the labels and benchmark items. All stages but the
last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm import bpe, cotrain, decontaminate, jobs, near_copies, personal_data
from candleworks.session import workspace
from candleworks.sources.tables import read_table


def _keyed(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a column of unique keys, and its name; ids won't do, since they may be missing or repeated.

    In a table read straight from Parquet files, the key is a row's place in them, so that nothing is written. Any other
    table is written with its keys first, so that all reads see the same ones.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    if docs._jdf.queryExecution().analyzed().getClass().getSimpleName() == "LogicalRelation":
        place = F.concat_ws(":", F.xxhash64("_metadata.file_path").cast("string"), F.col("_metadata.row_index").cast("string"))
        return docs.select("*", place.alias(key)), key
    folder = workspace(spark, "rows")
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder), key


def _by_key(rows: DataFrame, key: str) -> DataFrame:
    """The rows under their keys, for operators that judge by ``doc_id``."""
    return rows.withColumn("doc_id", F.col(key)).drop(key)


def _without(rows: DataFrame, key: str, dropped_keys: DataFrame) -> DataFrame:
    return rows.join(dropped_keys.toDF(key), key, "left_anti").drop(key)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. Empty tables stay empty; null texts are judged as empty ones."""
    rows, key = _keyed(spark, docs)
    classifier = cotrain.fit(docs, jobs.good_labels(spark, tables_dir))
    return _without(rows, key, cotrain.score(_by_key(rows, key), classifier).filter("not kept").select("doc_id"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each class of near copies, that with the smallest id; rows without an id come last."""
    rows, key = _keyed(spark, docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key")).alias("place")
    classes = near_copies.near_copies(rows.select(place, "text"), "place")
    return _without(rows, key, classes.filter("place.key != class_id.key").select("place.key"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that share too many words with benchmark items; those without words stay."""
    (rows, key), items = _keyed(spark, docs), read_table(spark, tables_dir, "benchmark")
    return _without(rows, key, decontaminate.contamination(_by_key(rows, key), items).filter("contaminated").select("doc_id"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind; lengths follow the new texts."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode(docs, bpe.read_ranks(jobs.rank_file()))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables, each over the last one's written result."""
    folder, docs = workspace(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
