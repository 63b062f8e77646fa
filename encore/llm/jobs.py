"""The corpus jobs: each applies one operator of this package to a whole delivered table.

Every job is a function ``(spark, base) -> DataFrame``, where ``base`` holds the Parquet
tables.  Tokenizer files are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import bpe, exact_dedup, language, mixing, posting_lists, pseudonyms, quality, simhash, token_counts, token_files, top_k
from encore.llm.samples import even_sample
from encore.workspace import run_folder

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS = (5, 2, 1), 1.5, 2
TOKEN_LIMIT = 512
NEIGHBOURS = 20
DOCUMENT_END = 2
#: Pseudonyms are only as secret as this key; a deployment sets its own.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY", "encore")


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weighted_targets(names: list[str | None], sizes: list[int]) -> list[float]:
    """One and a half times the corpus, shared by the weights 5, 2, 1 in turn, no source more than twice."""
    weights = [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(names))]
    return mixing.share_by_weight(sizes, weights, MIX_SHARE * sum(sizes), MOST_REPEATS)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes, and into which shards."""
    docs = _documents(spark, base).select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed, _ = mixing.mix_sources(docs, "doc_id", "source", F.col("words"), weighted_targets)
    return mixed.select("doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken"), "shards")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over a context of 512 tokens."""
    docs = _documents(spark, base)
    count = token_counts.token_count(spark, F.col("text"), tokenizer_file("byte_bpe_50k.json"))
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count.alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document and decode it again; digests of both sides show what changed."""
    docs = _documents(spark, base).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = bpe.encode_texts(docs, "text", tokenizer_file("byte_bpe_50k.json"), decoded="decoded")
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def pseudonymous_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the personal data in its text replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymize(_documents(spark, base).select("doc_id", "text"), "text", PSEUDONYM_KEY)


def _remainder(key: str, n: int) -> Column:
    """A fixed split of documents: CRC-32 of the key as text, modulo ``n``."""
    return F.crc32(F.col(key).cast("string")) % n


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = _documents(spark, base)
    held_out = F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False))
    network = language.fit(docs.where(~held_out), "text", "lang", "doc_id")
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(docs, F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which document stays of each group of identical texts, for every document."""
    docs = _documents(spark, base).select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    kept = exact_dedup.keep_one_per_text(docs).select("text_sha256", F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size"))
    return docs.drop("text").join(kept, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all, by integer inner product."""
    rows = spark.read.parquet(f"{base.rstrip('/')}/embeddings.parquet")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.when(usable, F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)))
    return top_k.top_k(rows, "vec_id", vector, F.col("vec_id") % 20 == 0, NEIGHBOURS)


def token_id_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents' token ids as fixed-length sequences; place and checksum of each, read back."""
    folder = run_folder(spark, "token-ids")
    index = token_files.write_token_files(_documents(spark, base), "doc_id", "text", tokenizer_file("word_bpe_49k.json"), DOCUMENT_END, folder)
    crc = token_files.read_documents(folder, token_files.ids_crc32, "long")
    return index.select("doc_id", "start", "n_tokens", crc("file", "at", "n_tokens").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_documents(spark, base), width=3, distance=3)


def document_quality(spark: SparkSession, base: str, labels_per_class: int = 4000) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled ones.

    Training uses about ``labels_per_class`` documents of each label, which bounds what the
    driver gets.
    """
    docs, labels = _documents(spark, base), spark.read.parquet(f"{base.rstrip('/')}/labels.parquet")
    held_out = F.coalesce(_remainder("doc_id", 3) == 1, F.lit(False))
    chosen = even_sample(labels.where(~held_out & F.col("quality").isin(0, 1)).select("doc_id", "quality"), "quality", "doc_id", labels_per_class)
    rows = docs.join(F.broadcast(chosen), "doc_id").select("quality", quality.statistics_of(F.col("text")), "doc_id").collect()
    rows.sort(key=lambda r: (r[2], r[0]))
    trees = quality.train(np.array([r[1] for r in rows]), np.array([float(r[0]) for r in rows])) if rows else quality.UNTRAINED
    return docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(spark, F.col("text"), trees).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def approximate_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one, by inner product."""
    rows = spark.read.parquet(f"{base.rstrip('/')}/embeddings.parquet")
    return posting_lists.nearest_neighbours(rows, "vec_id", "embedding", F.col("vec_id") % 20 == 0, NEIGHBOURS)
