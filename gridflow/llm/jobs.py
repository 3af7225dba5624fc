"""Ready-to-run corpus jobs over a folder of tables stored as ``<name>.parquet``.

Each takes ``(spark, folder)`` and returns one DataFrame over the whole table.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.llm import (
    collocations,
    contamination,
    divergence,
    html,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
    surrogates,
    tokens,
    toxicity,
    vectors,
)
from gridflow.sources.tables import read_table

# Words per shingle and most differing bits of linked fingerprints.
SHINGLE, BITS = 3, 2
SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 1024
COSINE = 0.98
# Words of a passage that counts as repeated.
REPEATED_WORDS = 13
# Least quality score of a document that is kept.
GOOD = 0.3
TOXIC = 0.5
SHARDS = [f"shard-{i:03d}" for i in range(64)]
# Surrogates follow from this key; a production run sets its own, kept secret.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY", "gridflow")

# A label row's key decides its use: one fifth is never learnt from, one fifth calibrates.
_FIFTH = "crc32(cast(doc_id as string)) % 5"

# The label table says only whether a text is toxic; so many kinds are told apart by their terms.
TOXIC_KINDS = 2


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Fit on the labels outside of the held-out fifth."""
    return quality.fit_quality(docs, labels.where(f"{_FIFTH} != 0"), f"crc32(cast(id as string)) % 5 = 1")


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their personal data and secrets replaced, and how many
    strings that were."""
    docs = read_table(spark, folder, "documents")
    return surrogates.replace_personal_data(docs, SURROGATE_KEY, count="n_replaced")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(read_table(spark, folder, "documents"), shingle=SHINGLE, radius=BITS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document piece in sequences of fixed length."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item that the document holds."""
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    found = contamination.contaminated_passages(docs.select("doc_id", "text"), benchmark)
    return found.select("doc_id", F.explode("matches").alias("match")).select(
        "doc_id", F.col("match.item").alias("item_id"), "match.cosine", "match.overlap", F.col("match.word").alias("first_word")
    )


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The training shard of every document; equal keys and texts share one."""
    docs = read_table(spark, folder, "documents")
    return sharding.place_on_shards(docs, SHARDS, ["doc_id", "text"]).select("doc_id", "source", "lang", "shard")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity probabilities of every document, and whether it counts as toxic."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    chain = toxicity.fit_toxicity(docs, labels.where(f"{_FIFTH} != 0"), {"toxic": "toxic = 1"}, kinds=TOXIC_KINDS)
    scores = toxicity.with_toxicity(docs.select("doc_id", "text"), chain)
    kinds = [F.col(k).alias(f"p_{k}") for k in chain.categories]
    return scores.select("doc_id", *kinds, (F.col("toxic") >= TOXIC).alias("is_toxic"))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vectors.near_duplicates(read_table(spark, folder, "embeddings"), COSINE)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = html.extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The exact token count of every document."""
    return tokens.token_counts(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), TOKEN_LIMIT)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scores = quality.with_quality(docs.select("doc_id", "text"), quality_model(docs, labels))
    held_out = F.coalesce(F.expr(f"{_FIFTH} = 0"), F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two or three words that stand out most in each language."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses because an earlier one has them in the
    same passage, and a checksum of the words it keeps."""
    cut = repeats.without_repeats(read_table(spark, folder, "documents"), REPEATED_WORDS)
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, part: n + part["end"] - part["start"])
    return cut.select("doc_id", "n_words", lost.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ in their words, and in which."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))
