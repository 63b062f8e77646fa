"""Prepare the documents for training: five stages, each reading what the one before has stored.

1. ``language``: drop documents whose language the network can't tell.
2. ``exact copies``: keep one document of each text.
3. ``near-duplicates``: keep one document of each group linked by SimHash.
4. ``source mix``: draw documents so that the sources reach their target weights; one row
   per draw, in the shards' order.
5. ``token ids``: encode the texts, and check that they decode to themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import bpe, exact_dedup, jobs, language, mixing, simhash
from encore.workspace import run_folder


#: A text stays if its likeliest language has at least this probability; less is hardly better than a guess.
LEAST_CERTAIN = 0.4


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose language the network can tell.

    Null texts and those without a letter go, and so do texts that are about as much of one
    language as of others.  Without labelled texts there is no network, and every text with a
    letter stays.
    """
    network = language.fit(docs, "text", "lang", "doc_id")
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.identify(docs, F.col("text"), network)["score"] >= LEAST_CERTAIN)


def one_of_each_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the largest doc_id of each distinct text."""
    return exact_dedup.keep_one_per_text(docs).select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group; rows of one doc_id are one document."""
    groups = simhash.near_duplicates(docs, width=3, distance=3)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def source_mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the mix draws them, each shard's in random order."""
    mixed, _ = mixing.mix_sources(docs, "doc_id", "source", jobs.word_count(F.col("text")), jobs.weighted_targets)
    return mixing.written_order(mixed, "doc_id", mixed.columns[-1]).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Each row's token ids (little-endian unsigned 32-bit integers), their number, and whether they decode to the text."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = bpe.encode_texts(texts, "text", jobs.tokenizer_file("byte_bpe_50k.json"), decoded="decoded")
    return encoded.select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), (F.col("decoded") == F.col("text")).alias("restored"))


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_each_text),
    ("near-duplicates", one_of_near_duplicates),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents below ``base``; each stage's result is stored and read again."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
