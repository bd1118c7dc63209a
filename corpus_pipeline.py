"""From raw documents to packed training sequences.

``run(spark, root)`` takes ``<root>/documents.parquet`` through the stages in
order. Each stage writes Parquet to the shared work folder, and the next one
reads it, so a later failure repeats one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import language, mixing, near_copies, packing, secrets
from candela.session import run_folder


def _rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE)


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops texts without letters, and those unlike every language that the labelled documents show."""
    model = language.train(docs.select("text", "lang", F.col("doc_id").alias("key")))
    return language.drop_unknown(docs, model)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of every group of near copies."""
    return near_copies.drop_near_copies(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Blanks secrets out of the texts; every document stays."""
    return secrets.redact_secrets(docs, _rank_file())


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Gives documents a ``position`` in which each source keeps to its target weight throughout; every document stays."""
    return mixing.mix_sources(docs).drop("slot")


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the token ids of all documents into sequences of 2048, in the order of the mix.

    Stored files are not read back in the order of their rows, so the texts are sorted here.
    """
    return packing.pack_documents(docs.select("doc_id", "text", "position").orderBy("position"), _rank_file())


STAGES = [
    ("language", known_languages),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the stored documents; returns the pieces of the packed sequences."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, root)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
