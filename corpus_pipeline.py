"""From raw documents to token ids: the stages a text corpus goes through before training.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes it as Parquet and
reads it again as the next stage's documents, so a later failure never repeats earlier stages'
work.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm import decontamination, language, near_duplicates, pieces, secrets
from ridemart.session import work_root
from ridemart.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language is recognised: null texts and texts without letters.

    Languages are learnt from the documents' own ``lang``.  Where none can be learnt, as when it is
    null in every row, no text can be given a language, but the same documents are dropped.
    """
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.identify("text", profiles)["lang"] != language.UNKNOWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each class of near-duplicates."""
    classes = near_duplicates.near_duplicate_classes(docs.select("doc_id", "text"))
    return docs.join(classes.where("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is text of the benchmark."""
    marked = decontamination.contamination(docs.select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return docs.join(marked.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in texts; all documents stay, and n_chars follows the text."""
    found = docs.withColumn("_secrets", secrets.find_secrets("text", secrets.learn_formats(docs)))
    changed = F.size("_secrets") > 0
    clean = found.withColumn("text", secrets.redact("text", "_secrets"))
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", n_chars).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    model = pieces.read_model()
    encoded = docs.select("doc_id", "lang", "source", "text", pieces.encode("text", model).alias("ids"))
    exact = pieces.decode("ids", model) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put ``documents`` through all stages and return the last one's rows."""
    folder = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
