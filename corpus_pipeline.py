"""From raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before kept and the folder of tables, and
returns documents with the same columns; the last one returns where each piece of text is packed.
``run`` writes every stage's result to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.curriculum import mix_sources
from tillroll.llm.jaccard_join import jaccard_groups
from tillroll.llm.language_id import UNKNOWN, identify_language, learn_profiles
from tillroll.llm.packing import pack_documents
from tillroll.llm.personal_data import redact, train_detector
from tillroll.llm.shared import keep, small_side

# Texts from this length on tell their language more surely than the table does.
TELLING_CHARS = 100


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tell the language of every document by its text; packing keeps languages apart.

    Documents in which none can be told are dropped: null texts and texts without a letter. The
    languages are those in the table; without any, a document keeps what it has. So does one with a
    language whose text is too short to prove it wrong.
    """
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    found = identify_language(rows, learn_profiles(docs), id_col="row")
    told = F.when(F.col("row.lang").isNull() | (F.length("row.text") >= TELLING_CHARS), F.nullif("lang_pred", F.lit(UNKNOWN)))
    lang = F.coalesce(told, F.col("row.lang"))
    return found.select(*(lang.alias(c) if c == "lang" else F.col("row").getField(c).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its
    five-word shingles. Rows under one id are one document."""
    groups = jaccard_groups(docs, words=5, percent=80)
    copies = keep(groups.where("doc_id != component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(small_side(copies), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    clean = redact(docs, train_detector(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents to meet the sources' target weights, in training order.

    Rows under one id are taken alike.
    """
    plan = mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(F.min("positions").alias("positions"))
    rows = docs.select(F.col("doc_id").alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    mixed = rows.join(plan, F.col("key").eqNullSafe(F.col("id"))).select("key", "row", F.explode("positions").alias("position"))
    return mixed.repartitionByRange("position", "key").sortWithinPartitions("position", "key").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into sequences of 2048 words of one language, without two copies of one text in any."""
    return pack_documents(docs, apart_col="lang")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
