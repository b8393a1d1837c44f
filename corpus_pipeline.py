"""Turn raw documents into training sequences.

``STAGES`` names the steps in their order. Each takes the documents that the
step before it kept and reads them from storage, so that a failed step can be
run again by itself. All but the last return rows like those of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.language import UNKNOWN, identify_languages, train_languages
from farelens.llm.packing import pack_documents
from farelens.llm.rows import stored, tokenizer_file
from farelens.llm.simhash import drop_near_duplicates
from farelens.llm.toxicity import score_toxicity, train_toxicity
from farelens.sources.tables import read_table

TOXIC_FROM = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that labelled documents are in; texts without letters go."""
    model = train_languages(docs, tokenizer_file("piece_bpe_32k.model"))
    return identify_languages(docs, model).filter(F.col("lang_pred") != UNKNOWN).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on all labels, scores below ``TOXIC_FROM``."""
    weights, bias = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, weights, bias).filter(F.col("score") < TOXIC_FROM).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every token of every document in sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
