"""Jobs over the tables ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings`` of a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from . import (
    decontamination, language, neighbours, packing, passages, phrases, ranking, repetition, simhash, token_files, toxicity, unigram, urls,
)

END_OF_TEXT = 2
ASKING_SHARE = 100  # one of so many vectors is a query
URL_RULES = [
    urls.Rule("com", "/", urls.ALLOW),
    urls.Rule("example.com", "/en/", urls.BLOCK),
    urls.Rule("www.example.com", "/en/", urls.ALLOW),
    urls.Rule("net", "/es/", urls.BLOCK),
    urls.Rule("net", "/fr/", urls.BLOCK),
]


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> Path:
    """A file in the folder of tokenizers that the environment names."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on: about a fifth of them."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each benchmark item found in a document, with its similarity and place."""
    return decontamination.find_benchmark_items(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of each document, learned from those not held out."""
    documents = table(spark, sf_dir, "documents")
    known = language.learn_languages(documents.where(~held_out(F.col("doc_id"))))
    found = language.identify_languages(documents, known)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token-id files, and describe what reading them back gives."""
    folder = run_folder(spark, "token-ids")
    definition = tokenizer_file("byte_bpe_50k.json").read_text()
    files = token_files.write_token_files(table(spark, sf_dir, "documents"), folder, definition, END_OF_TEXT)
    return token_files.read_token_files(spark, folder, files)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document an earlier one has in runs of 50, and a digest of the others."""
    found = passages.repeated_passages(table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of unigram tokens of each document."""
    vocabulary = unigram.ranked_vocabulary(tokenizer_file("piece_bpe_32k.model").read_bytes())
    return unigram.count_tokens(table(spark, sf_dir, "documents"), vocabulary)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return urls.judge_urls(table(spark, sf_dir, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicate_groups(table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from labelled documents that are not held out."""
    documents, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    model = toxicity.learn_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of several permitted lengths."""
    definition = tokenizer_file("byte_bpe_50k.json").read_text()
    return packing.pack_documents(packing.token_lengths(table(spark, sf_dir, "documents"), definition))


def repetition_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition measures of each document and whether it passes the quality rules."""
    return repetition.repetition_rules(table(spark, sf_dir, "documents"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranking.best_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def collocated_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return phrases.collocations(table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    vectors = table(spark, sf_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % ASKING_SHARE == 0))
