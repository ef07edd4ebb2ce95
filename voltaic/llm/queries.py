"""The corpus jobs over a folder of Parquet tables, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm import near_duplicates, page_text, personal_data, piece_codec, quality_score, sharding, source_mix
from voltaic.llm import perplexity_rules, token_counts, top_k_search, toxicity
from voltaic.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
#: Scores from here on count as the class they are the score of.
BAR = 0.3
#: Tokens of a model's usual context.
TOKEN_LIMIT = 4096
SHARDS = 24


def model_path(folder: str | None = None) -> str:
    """The sentencepiece model in a folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no score is fitted on."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def judged(scores: DataFrame, out: Column) -> DataFrame:
    return scores.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= BAR).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents with a Jaccard similarity of 0.8 or more over five-word runs."""
    return near_duplicates.similar_documents(read_table(spark, tables, "documents"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    encoded = piece_codec.encode_documents(read_table(spark, tables, "documents"), model_path())
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = read_table(spark, tables, "embeddings")
    return top_k_search.top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def personal_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: counts of the fixed formats and all spans as kind:start:end."""
    found = personal_data.find_personal_data(read_table(spark, tables, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, personal_data.BASE), F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans")
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, fitted on four fifths of the labels."""
    labels = read_table(spark, tables, "labels").select("doc_id", F.col("quality").alias("label"))
    return judged(quality_score.score_quality(read_table(spark, tables, "documents"), labels.where(~held_out(5, 0))), held_out(5, 0))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document and whether it exceeds a model's usual context."""
    counts = token_counts.count_tokens(read_table(spark, tables, "documents"), model_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """The quality rules' measures and verdict for every document."""
    return perplexity_rules.apply_quality_rules(read_table(spark, tables, "documents"))


def article_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    texts = page_text.extract_text(read_table(spark, tables, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels."""
    docs = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels").select("doc_id", F.col("toxic").alias("label"))
    return judged(toxicity.score_toxicity(docs, toxicity.learn_lexicon(docs, labels.where(~held_out(4, 2)))), held_out(4, 2))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document in a mixture that lifts small sources."""
    return source_mix.mix_sources(read_table(spark, tables, "documents"))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shard of every document and its place there; the key alone decides the shard."""
    shards = sharding.assign_shards(read_table(spark, tables, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
