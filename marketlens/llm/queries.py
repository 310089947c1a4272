"""The corpus operators applied to whole tables, one comparable row per record.

Each function takes (spark, source_dir), with source_dir holding the corpus tables as
Parquet: documents, labels, pages and benchmark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import alignment, byte_bpe, decontamination, factorisation, html_text, quality, repeats, sharding, simhash, toxicity, url_filter

SHARDS = 24


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest doc_id of its group of near duplicates."""
    found = simhash.near_duplicates(read(spark, source_dir, "documents"), shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the token ids and of the decoded bytes."""
    pieces = byte_bpe.read_ranks(spark)
    ids = read(spark, source_dir, "documents").select("doc_id", byte_bpe.encode("text", pieces).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode("ids", pieces), 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which crawled pages to take, by rule or by path template."""
    return url_filter.filter_urls(read(spark, source_dir, "pages").select("page_id", "url")).drop("url")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and with how many edits."""
    return decontamination.find_benchmark(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, content share and verdict of every document."""
    docs = read(spark, source_dir, "documents")
    model = quality.train_line_model(docs, read(spark, source_dir, "labels"))
    return quality.judge_quality(docs.select("doc_id", "text"), model).drop("text")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law")
    )
    return sharding.assign_shards(rows, "doc_id", SHARDS)


def held_out() -> Column:
    """A third of the documents, by their id, whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    docs = read(spark, source_dir, "documents")
    lexicon = toxicity.train_lexicon(docs, read(spark, source_dir, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), lexicon).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes or more that repeat."""
    found = repeats.remove_repeats(read(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = read(spark, source_dir, "pages")
    text = html_text.extract_text("html", html_text.train_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its pairs are."""
    found = alignment.align_documents(read(spark, source_dir, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.weigh_links(found.withColumn("groups_sha256", digest).drop("groups"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = read(spark, source_dir, "documents")
    machine = factorisation.train_classifier(docs, read(spark, source_dir, "labels").where(~apart), metadata=["n_chars"])
    found = factorisation.classify(docs.select("doc_id", "text", "n_chars"), machine, metadata=["n_chars"])
    return found.select("doc_id", apart.alias("held_out"), "score", "predicted")
