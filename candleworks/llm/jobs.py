"""The operators applied to the tables in a folder, each returning a full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm import (bpe, clusters, cotrain, decontaminate, hard_negatives, hilbert, language_id, main_text, near_copies,
                             perplexity, personal_data, url_rules, vectors, warc)
from candleworks.session import workspace
from candleworks.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def rank_file() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode the ids: token count and digests of both."""
    ranks = bpe.read_ranks(rank_file())
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs, ranks), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, repetition and perplexity rules over every document."""
    return perplexity.apply_rules(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_text(read_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain identifiers in every document by kind, and all spans with the disguised ones."""
    found = personal_data.find_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    plain = F.filter("personal_spans", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS),
                        F.sha2(personal_data.digest(plain), 256).alias("base_sha256"),
                        personal_data.digest(F.col("personal_spans")).alias("spans"))


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every web page to WARC files and read the records back."""
    folder = workspace(spark, "archive")
    folder = folder if "://" in folder else f"file://{os.path.abspath(folder.removeprefix('file:'))}"
    warc.write(read_table(spark, tables_dir, "pages"), folder)
    return warc.read(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def metadata_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 16 shards of equal row counts, along a curve over its metadata."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        "lang", "source")
    axes = {"by_lang": F.col("lang"), "by_source": F.col("source"), "by_size": F.col("size")}
    return hilbert.cut_runs(docs, axes, 16, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


URL_RULES = [
    url_rules.Rule("com", "/", "allow"),
    url_rules.Rule("example.com", "/en/", "block"),
    url_rules.Rule("www.example.com", "/en/", "allow"),
    url_rules.Rule("net", "/es/", "block"),
    url_rules.Rule("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the address of every web page by the rules and by the pages it is equivalent to."""
    return url_rules.judge(read_table(spark, tables_dir, "pages"), URL_RULES)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that every document shares with benchmark items."""
    found = decontaminate.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_copies.near_copies(read_table(spark, tables_dir, "documents"))


def good_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled documents: good ones are of quality and not toxic."""
    return read_table(spark, tables_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a classifier co-trained on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return cotrain.score(docs, cotrain.fit(docs, good_labels(spark, tables_dir)))


CLUSTERS, CLUSTER_ROUNDS, VECTOR_WIDTH = 40, 5, 64


def centroid_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every whole embedding among 40, with the spread of each cluster and of all."""
    table = read_table(spark, tables_dir, "embeddings")
    points = table.filter((F.size("embedding") == VECTOR_WIDTH) & vectors.is_finite(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("id"), vectors.to_integers(F.col("embedding")).alias("point"))
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256)
    first = [row.point for row in points.orderBy(drawn.asc_nulls_last(), "point").limit(CLUSTERS).collect()]
    placed, centroids = clusters.cluster(points, first, CLUSTER_ROUNDS)
    spread = {row.cluster: row.inertia for row in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [(number, spread.get(number, 0), ",".join(map(str, centroid))) for number, centroid in enumerate(centroids)]
    about = spark.createDataFrame(digests, "cluster int, cluster_inertia long, components string")
    return placed.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", F.lit(sum(spread.values())).cast("long").alias("inertia"),
        F.sha2("components", 256).alias("centroid_sha256"))


def hard_negative_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for one embedding in a hundred, among all; every seventh is given a wrong label first."""
    table = read_table(spark, tables_dir, "embeddings").filter(F.col("label").isNotNull() & vectors.is_finite(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    points = table.select(F.col("vec_id").cast("long").alias("id"), label.cast("int").alias("label"),
                          vectors.to_integers(F.col("embedding")).alias("point"))
    return hard_negatives.mine(points, points.filter(F.col("id") % 100 == 0))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    learned = language_id.fit(docs.filter(fold != 0))
    return language_id.identify(docs.select("doc_id", (fold == 0).alias("held_out"), "text"), learned).drop("text")
