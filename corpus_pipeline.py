"""A text corpus made ready for training: filtered, deduplicated, decontaminated and tokenised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import contamination, passages, pieces, quality_rules, similarity_join
from quarry.llm.corpus import fresh_path, table, vocabulary
from quarry.session import cut_lineage


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned quality rules reject; rows without doc_id stay."""
    statistics = cut_lineage(quality_rules.text_statistics(docs))
    rules = quality_rules.fit_rules(statistics, table(spark, sf_dir, "labels"))
    rejected = quality_rules.apply_rules(statistics, rules).where("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of similar ones."""
    return similarity_join.one_of_each_group(docs, fresh_path(spark, "similar_groups"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; n_chars follows the text."""
    cut = passages.without_repeated_passages(docs, fresh_path(spark, "passages"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return contamination.without_contamination(docs, table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with the text that they decode to."""
    return pieces.encode_decode(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("token pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents; each stage's result is written and read back."""
    path = fresh_path(spark, "pipeline")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
