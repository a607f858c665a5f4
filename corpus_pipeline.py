"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage consumes the previous stage's output. All stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from waypulse.llm.documents import read_corpus_table
from waypulse.llm.exact_dedup import drop_exact_duplicates
from waypulse.llm.mixing import mix_sources
from waypulse.llm.near_dedup import drop_near_duplicates
from waypulse.llm.packing import pack_documents, unpack_pieces
from waypulse.llm.queries import (
    EOD_TOKEN_ID,
    MIXTURE,
    SEQUENCE_LENGTH,
    TOKENIZER_FILE,
    TOXICITY_THRESHOLD,
    fit_toxicity_model,
)
from waypulse.llm.tokens import read_tokenizer
from waypulse.llm.toxicity import drop_toxic
from waypulse.workspace import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null texts, empty texts and duplicate rows are retained. Texts are scored without truncation. Empty input returns
    an empty result, and extra columns are preserved regardless of name.
    """
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group.

    Null text is treated as empty, and rows with null ids are dropped. Texts are compared without truncation. Empty
    input returns an empty result, and extra columns are preserved regardless of name.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping one row with the smallest id per group.

    Texts with no words are retained, and rows with null ids are dropped. Texts are compared without truncation. Empty
    input returns an empty result, and extra columns are preserved regardless of name.
    """
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mixture, emitting each row zero to three times.

    A null source is treated as its own source. Texts are never truncated, null or empty texts have zero size, and
    duplicate rows are sampled identically. Empty input returns an empty result, and extra columns are preserved
    regardless of name.
    """
    return mix_sources(docs, MIXTURE)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, returning one row per piece with its ``tokens`` and position.

    Null text is treated as empty, and long texts are split into multiple pieces. Empty input returns an empty result.
    Extra columns are dropped.
    """
    return unpack_pieces(
        pack_documents(
            docs, read_tokenizer(TOKENIZER_FILE), EOD_TOKEN_ID, SEQUENCE_LENGTH
        )
    )


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
