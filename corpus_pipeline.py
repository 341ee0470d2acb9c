"""From raw documents to packed training sequences, in five stages.

Every stage takes what its predecessor kept, as a table that was written and
read back, so a stage can be repeated alone. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontaminate import contaminated_documents
from shelfcast.llm.language import UNDETERMINED, identify, learn_filters
from shelfcast.llm.near_duplicates import near_duplicate_classes
from shelfcast.llm.packing import pack
from shelfcast.llm.personal_data import mask_personal_data
from shelfcast.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told (null texts and texts without a letter) and fills in missing languages."""
    filters = learn_filters(docs)
    if not filters.languages:  # no document is labelled, so every text with a letter stays
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = identify(docs, filters).where(F.col("lang_pred") != UNDETERMINED)
    return told.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates, once."""
    first = near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    leaks = contaminated_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind, and counts their characters anew."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of token ids, each from one document."""
    return pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_private_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed sequences; each stage's table stays in the run's folder."""
    work, docs = run_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
