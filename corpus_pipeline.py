"""From raw documents to token ids for training: each stage filters or rewrites the last one's.

``run`` applies the stages to the stored documents. Each stage's result is
written to the checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from killboard.llm import mixture, personal_data, pieces, queries, shingle_join, toxicity
from killboard.session import scratch_dir
from killboard.sources.tables import table_path

#: Columns of documents, which every stage but the last returns.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic. The model learns from the stored documents' labels."""
    labels = queries.training_labels(spark.read.parquet(table_path(sf_dir, "labels")))
    model = toxicity.train(docs, labels)
    return toxicity.keep_clean(docs.select(*COLUMNS), model, queries.TOXIC_FROM)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-copies."""
    groups = shingle_join.group_near_copies(docs)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.select(*COLUMNS).join(copies, "doc_id", "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask_texts(docs.select(*COLUMNS))


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target shares.

    Documents of rare values stand in the result several times.
    """
    mixed = mixture.sample_mixture(queries.with_mix_columns(docs.select(*COLUMNS)),
                                   list(queries.MIX_POWERS), queries.MIX_POWERS,
                                   share=queries.MIX_SHARE)
    times = mixture.copies(F.col("doc_id"), F.col("probability"))
    return (mixed.select(*COLUMNS, F.explode(F.array_repeat(F.lit(0), times)).alias("copy"))
            .drop("copy"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into token ids."""
    return pieces.encode_texts(docs, queries.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_copy),
    ("personal data", mask_personal_data),
    ("mixture", draw_mixture),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the encoded ones."""
    at = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{at}/{i}")
        docs = spark.read.parquet(f"{at}/{i}")
    return docs
