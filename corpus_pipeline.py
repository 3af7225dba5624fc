"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with the columns of ``docs``; the last returns packed token sequences' pieces.
``run`` writes every stage's result to the cluster's shared folder and starts
the next one from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.llm import contamination, jobs, packing, quality, simhash, surrogates
from gridflow.llm.storage import free_name, stored, use_small_batches
from gridflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose quality score is too low."""
    use_small_batches(spark)
    model = jobs.quality_model(docs, read_table(spark, folder, "labels"))
    score = free_name(docs, "score")
    return quality.with_quality(docs, model, score).where(F.col(score) >= jobs.GOOD).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    use_small_batches(spark)
    return simhash.one_per_group(docs, shingle=jobs.SHINGLE, radius=jobs.BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    use_small_batches(spark)
    matches = free_name(docs, "matches")
    found = contamination.contaminated_passages(docs, read_table(spark, folder, "benchmark"), name=matches)
    return found.where(F.size(matches) == 0).drop(matches)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets; ``n_chars`` follows the new text."""
    hidden = surrogates.replace_personal_data(docs, jobs.SURROGATE_KEY)
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    use_small_batches(spark)
    return packing.pack_documents(docs, jobs.tokenizer_path("word_bpe_49k.json"), jobs.SEQUENCE_TOKENS, ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
