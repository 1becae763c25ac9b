"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, documents, tables folder). ``run`` writes
every stage's result before the next one starts, so a failure repeats one stage
at most, and each stage reads only what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.llm import decontamination, language, packing, passages, simhash
from usagelens.llm.jobs import table, tokenizer_file
from usagelens.session import stored

SHINGLE_WORDS = 3
FINGERPRINT_BITS = 3


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages that the labelled ones teach."""
    return language.keep_known_languages(docs, language.learn_languages(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with close fingerprints."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, FINGERPRINT_BITS)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has."""
    return passages.remove_repeated_passages(docs)


def benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents that are left into training sequences."""
    return packing.pack_documents(packing.token_lengths(docs, tokenizer_file("byte_bpe_50k.json").read_text()))


STAGES = [
    ("language", known_languages),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("decontamination", benchmark_items),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
