"""A training corpus from raw documents, stage by stage.

Each stage reads what the one before kept, written as Parquet: toxic documents go, one
document of each group of near copies stays, secrets are masked, the rest is mixed to
target weights and turned into token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.mixing import mix, with_domain
from millstream.llm.pieces import default_model, encode_documents
from millstream.llm.secrets import mask_secrets
from millstream.llm.similar_sets import similar_documents
from millstream.llm.tables import corpus_table
from millstream.llm.toxicity import held_out, without_toxic
from millstream.sources.workspace import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't predicted to be toxic."""
    return without_toxic(docs, corpus_table(spark, sf_dir, "labels").where(~held_out()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies.

    Of rows that share this id one stays. Documents without an id or without words have
    no copies and all stay.
    """
    groups = similar_documents(docs)
    dropped = groups.where("n_shingles > 0 AND doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 AND doc_id IS NOT NULL").select("doc_id")
    first = kept.join(repeated, "doc_id").dropDuplicates(["doc_id"]).select(*docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(first)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in them masked."""
    return mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn to target weights; one that is drawn for several epochs is repeated."""
    return mix(with_domain(docs)).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return encode_documents(docs, default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents of ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
