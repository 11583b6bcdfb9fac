"""The operators of this subpackage applied to a folder of Parquet tables.

Each function takes a session and a folder and covers the whole table it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.curriculum import mix_sources
from tillroll.llm.fill_middle import fill_in_middle, restored
from tillroll.llm.jaccard_join import jaccard_groups
from tillroll.llm.language_id import identify_language, learn_profiles
from tillroll.llm.language_model import language_model_scores
from tillroll.llm.lattice_dedup import near_vectors
from tillroll.llm.merkle import merkle_manifest
from tillroll.llm.packing import pack_documents
from tillroll.llm.personal_data import find_personal_data, train_detector
from tillroll.llm.repeated_passages import remove_repeats
from tillroll.llm.shared import keep, new_folder, small_side
from tillroll.llm.slot_shards import shard_records
from tillroll.llm.topk_search import top_products
from tillroll.llm.warc_bundles import read_archives, write_archives


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(id_col: str, folds: int, fold: int):
    """Whether a row falls in a fold, by the check sum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def text_hash(text):
    return F.sha2(F.encode(text, "UTF-8"), 256)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_groups(table(spark, folder, "documents"), words=3, percent=90)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the highest inner product."""
    return top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = table(spark, folder, "documents")
    return find_personal_data(docs, train_detector(docs))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a WARC bundle and read back."""
    target = new_folder(spark, "archives")
    write_archives(table(spark, folder, "pages"), target)
    return read_archives(spark, target, with_text=False).drop("html")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    placed = shard_records(table(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents").withColumn("held_out", in_fold("doc_id", 4, 2))
    found = identify_language(docs, learn_profiles(docs.where("not held_out")))
    return found.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 words, without two near copies in any.

    Near copies share four fifths of their five-word shingles, directly or through others.
    Documents without an id are told apart by their texts.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text", "source", F.coalesce("doc_id", F.xxhash64("text")).alias("text_id"))
    groups = jaccard_groups(docs, id_col="text_id", words=5, percent=80)
    copies = keep(groups.where("text_id != component_id").select("text_id", "component_id").distinct(), "near-copies")
    docs = docs.join(small_side(copies), "text_id", "left")
    return pack_documents(docs, cluster=F.coalesce("component_id", "text_id"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often and when each document is taken in a mix of half as many words again."""
    return mix_sources(table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from six sevenths of them."""
    return language_model_scores(table(spark, folder, "documents"), in_fold("doc_id", 7, 2))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return near_vectors(table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of 35 words that occur more than once."""
    cut = remove_repeats(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", text_hash(F.col("text")).alias("kept_sha256"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Hash tree over all documents with a proof for each, and an audit of a copy.

    The copy has lost the line breaks in every document whose id has an even check sum.
    """
    docs = table(spark, folder, "documents")
    copy = F.when(in_fold("doc_id", 2, 0), F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    audited = merkle_manifest(docs, received=copy)
    proof = F.sha2(F.replace(F.array_join("proof", ""), F.lit("*"), F.lit("")), 256)
    return audited.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), "folded_root", "verified")


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Half of all documents rearranged to learn filling in the middle, and put back in order."""
    out = fill_in_middle(table(spark, folder, "documents"))
    back = restored(F.col("output"), F.col("form"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", text_hash(F.col("output")).alias("output_sha256"), text_hash(back).alias("restored_sha256"))
