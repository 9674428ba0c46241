"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
but the last returns documents, and each result is checkpointed before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.llm.corpus import read_table
from garimpo.llm.decontamination import drop_contaminated
from garimpo.llm.jaccard import drop_near_duplicates
from garimpo.llm.packing import pack_documents
from garimpo.llm.pii.detection import redact
from garimpo.llm.pii.model import default_detector
from garimpo.llm.quality import drop_low_quality
from garimpo.sources.files import PathLike
from garimpo.sources.scratch import IterationCheckpoint


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: PathLike) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: PathLike
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: PathLike) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: PathLike
) -> DataFrame:
    """Redact PII and secrets, and adjust ``n_chars`` by the change in text length."""
    text_length = F.coalesce(F.length("text"), F.lit(0))
    docs = docs.withColumn("n_chars", F.col("n_chars") - text_length)
    return redact(docs, default_detector(spark)).withColumn(
        "n_chars", F.col("n_chars") + text_length
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: PathLike) -> DataFrame:
    """Tokenize the documents and pack their chunks into 1024-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii_redaction", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: PathLike) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
