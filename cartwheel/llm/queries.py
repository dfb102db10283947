"""The corpus operators applied to whole tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (decontamination, exact_search, html_content, language_id, mixing, near_duplicates, packing,
                           phrases, pii, quality_model, quality_rules, toxicity, vector_codes)
from cartwheel.llm.labelled import labelled_sample

#: Labelled texts of each class that a classifier learns from at most.
TOXIC_EXAMPLES, QUALITY_EXAMPLES = 1500, 3000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document is in, for holding some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def judge_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule metrics and verdict of every document."""
    judged = quality_rules.score_rules(table(spark, data_dir, "documents"), lang="lang")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_content.extract_pages(table(spark, data_dir, "pages"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from labelled documents outside a held-out fifth."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train(labelled_sample(docs, table(spark, data_dir, "labels"), "toxic", fold(5) != 0,
                                           TOXIC_EXAMPLES, seed=3))
    return with_decision(toxicity.score_toxicity(docs, model), fold(5) == 0)


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from labelled documents outside a held-out third."""
    docs = table(spark, data_dir, "documents")
    model = quality_model.train(labelled_sample(docs, table(spark, data_dir, "labels"), "quality", fold(3) != 1,
                                                QUALITY_EXAMPLES, seed=8))
    return with_decision(quality_model.score_quality(docs, model), fold(3) == 1)


def with_decision(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from all documents outside a held-out third."""
    docs = table(spark, data_dir, "documents")
    models = language_id.train(language_id.count_grams(docs.filter(fold(3) != 1)))
    predicted = language_id.predict_languages(docs, models)
    return predicted.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score",
                            "accepted")


def find_document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the base patterns' spans, and all spans as text."""
    docs = table(spark, data_dir, "documents")
    found = pii.find_personal_data(docs, pii.learn_patterns(docs))
    place = F.create_map(*[F.lit(x) for pair in zip(pii.KINDS, range(4)) for x in pair])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    in_order = F.sort_array(F.transform(F.concat("base", "added"), lambda s: F.struct(
        place[s["kind"]].alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in pii.KINDS], F.sha2(written("base"), 256).alias("base_sha256"),
                        written(in_order).alias("spans"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.mix_sources(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    rows = table(spark, data_dir, "embeddings").select("vec_id", exact_search.quantize(F.col("embedding")).alias("vector"))
    return exact_search.top_k(rows, F.col("vec_id") % 100 == 0)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and how many others it is linked to."""
    classes = near_duplicates.near_duplicate_classes(table(spark, data_dir, "documents"))
    return classes.select("doc_id", "class_id", "n_links")


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 1024."""
    return packing.pack_documents(table(spark, data_dir, "documents"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with what they lose."""
    return vector_codes.encode_embeddings(table(spark, data_dir, "embeddings"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat ten words or more of a benchmark item, and which items."""
    found = decontamination.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def mine_document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words keep company most."""
    return phrases.mine_phrases(table(spark, data_dir, "documents"))
