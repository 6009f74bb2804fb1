"""The operators of this package on the stored corpus tables.

Each function takes the session and the folder of ``<table>.parquet``, runs
over the whole table and returns the operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from killboard.llm import (cap_filters, curve_shards, decontamination, mixture, personal_data,
                           pieces, repeated_passages, shingle_join, toxicity)
from killboard.sources.tables import table_path

#: File in the tokenizer folder whose vocabulary encodes the corpus.
VOCABULARY_FILE = "piece_bpe_32k.model"
TOXIC_FROM = 0.3
SHARDS = 40
#: How far the mix follows the corpus's own shares: 1 keeps them, 0 makes all values equal.
MIX_POWERS = {"source": 0.85, "lang": 0.85, "topic": 0.85}
#: Tokens of the mix, as a share of the corpus's own.
MIX_SHARE = 1.0


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def default_vocabulary() -> pieces.Vocabulary:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn from; a quarter of the ids, told by their checksum, is held out."""
    return labels.where(~held_out())


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that are not held out."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, training_labels(_table(spark, folder, "labels")))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "sentences")


def documents_along_curve(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal row counts along a curve of their metadata."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, folder, "documents")
    placed = curve_shards.place_on_curve(docs, ["source", "lang", "n_chars"]).select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), "source", "lang", "n_chars", "curve")
    return curve_shards.cut_runs(placed, SHARDS, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source", "lang", "n_chars", "curve")


def near_copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return shingle_join.group_near_copies(_table(spark, folder, "documents"), 4, 85)


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs and passages that documents repeat from earlier ones."""
    return repeated_passages.find_repeats(_table(spark, folder, "documents"))


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, spans and masked text."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    plain = personal_data.KINDS[:4]
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in plain),
        F.sha2(personal_data.span_list(F.col("spans"), plain).cast("binary"), 256)
        .alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"), "masked")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of cosine 0.95 or more: links, groups and the one that each group keeps."""
    found = cap_filters.link_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def with_mix_columns(docs: DataFrame) -> DataFrame:
    """Documents with the tokens and the topic that the mix is balanced by."""
    return docs.withColumn("tokens", mixture.count_tokens(F.col("text"))) \
        .withColumn("topic", mixture.coarse_topic(F.col("text")))


def documents_by_target_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document stands in a mix that evens out sources, languages and topics."""
    docs = with_mix_columns(_table(spark, folder, "documents")).select(
        "doc_id", "source", "lang", "topic", "tokens")
    mixed = mixture.sample_mixture(docs, list(MIX_POWERS), MIX_POWERS, share=MIX_SHARE)
    return mixed.withColumn("copies", mixture.copies(F.col("doc_id"), F.col("probability")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as ids of the vocabulary, and whether these decode to its text again."""
    return pieces.encode_texts(_table(spark, folder, "documents"), default_vocabulary(), verify=True)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents' words that stand in passages of the benchmark's items."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"),
                                               _table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["words"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"), "spans")
