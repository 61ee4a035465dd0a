"""Corpus queries: each applies one text operator to the whole ``documents`` table of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import contamination, exact_copies, language, passages, pieces, quality_rules, ranked_search, \
    repeated_bytes, similarity_join, token_counts, token_files, toxicity
from quarry.session import cut_lineage, work_path


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fresh_path(spark: SparkSession, job: str) -> str:
    """A new folder for one run's tables, in the folder that the cluster shares."""
    return work_path(spark, job, uuid.uuid4().hex)


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    return token_counts.unigram_token_counts(table(spark, sf_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return pieces.piece_digests(pieces.encode_decode(table(spark, sf_dir, "documents"),
                                                     vocabulary("piece_bpe_32k.model")))


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's token ids to ORC files and describe what the files give back."""
    path = fresh_path(spark, "token_ids")
    token_files.write_token_files(table(spark, sf_dir, "documents"), vocabulary("byte_bpe_50k.json"), path)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def quality_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document and whether the learned quality rules keep it."""
    statistics = cut_lineage(quality_rules.text_statistics(table(spark, sf_dir, "documents")))
    rules = quality_rules.fit_rules(statistics, table(spark, sf_dir, "labels"))
    return quality_rules.apply_rules(statistics, rules)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity with a model fitted on two thirds of the ids."""
    documents, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    model = toxicity.fit_toxicity(documents.where(~toxicity.held_out()), labels.where(~toxicity.held_out()))
    return (toxicity.toxicity_scores(documents, model)
            .select("doc_id", toxicity.held_out().alias("held_out"), "score",
                    F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted")))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language with profiles counted over three quarters of the ids."""
    documents = table(spark, sf_dir, "documents")
    profiles = language.fit_profiles(documents.where(~language.held_out()))
    return (language.predict_languages(documents, profiles)
            .select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of benchmark items and the documents that contain them."""
    return contamination.contaminated(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similarity_join.similar_groups(table(spark, sf_dir, "documents"), fresh_path(spark, "similar_groups"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages that a document shares with an earlier one."""
    return passages.repeated_passages(table(spark, sf_dir, "documents"), fresh_path(spark, "passages"))


def texts_without_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of each document that earlier documents have in runs of 50, and a digest of the rest."""
    cut = repeated_bytes.without_repeated_bytes(table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_copies.exact_copies(table(spark, sf_dir, "documents"))


def benchmark_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    return ranked_search.ranked_search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
