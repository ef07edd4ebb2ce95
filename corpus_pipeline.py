"""From raw documents to training tokens.

Each stage takes the documents that the stage before it kept and returns
documents with the same columns and a row number; the last one returns their
tokens. The number identifies a document, so rows without a ``doc_id`` and rows
that share one are judged and changed each by its own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.near_duplicates import similar_documents
from voltaic.llm.perplexity_rules import apply_quality_rules
from voltaic.llm.personal_data import find_personal_data, redact
from voltaic.llm.piece_codec import encode_documents
from voltaic.llm.queries import model_path
from voltaic.llm.source_mix import mix_sources
from voltaic.session import stage_table


#: Marks the column that numbers the documents. Spark keeps the mark in written tables.
MARK = "number_of_document"


def unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until the documents have no such column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents and the column with their numbers, which is added where no earlier stage did.

    New numbers are written with the documents, so that every later read finds the same.
    """
    for field in docs.schema:
        if field.metadata.get(MARK):
            return docs, field.name
    row = unused(docs, "row_number")
    new = docs.withColumn(row, F.monotonically_increasing_id()).withMetadata(row, {MARK: True})
    return stage_table(new, "numbered-documents"), row


def by_row(docs: DataFrame, row: str) -> DataFrame:
    """The documents with their number as ``doc_id``, for jobs whose results are joined back."""
    return docs.withColumn("doc_id", F.col(row)).drop(row)


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that are too short, repeat themselves or read unlike their language.

    Null and empty texts are too short. A null language counts as one of its own.
    """
    docs, row = numbered(docs)
    poor = apply_quality_rules(by_row(docs, row)).where(~F.col("kept")).select(F.col("doc_id").alias(row))
    return docs.join(poor, row, "left_anti").select(docs.columns)


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of similar ones: that with the smallest id, or the first of several with that id.

    Null, empty and blank texts have no words and are like no other. Texts of any length are compared as a whole.
    """
    docs, row = numbered(docs)
    alike = similar_documents(by_row(docs, row)).where("n_links > 0").select(F.col("doc_id").alias("number"), "class_id")
    named = docs.select(F.col(row).alias("number"), "doc_id")
    alike = stage_table(alike.join(named, "number"), "alike-documents")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number"))
    copies = alike.join(alike.groupBy("class_id").agg(first["number"].alias("number")), "number", "left_anti")
    return docs.join(copies.select(F.col("number").alias(row)), row, "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Puts the kind of personal data in the place of the data itself. Null and empty texts stay as they are."""
    docs, row = numbered(docs)
    found = unused(docs, "spans")
    spans = find_personal_data(by_row(docs, row)).where(F.size("spans") > 0).select(F.col("doc_id").alias(row), F.col("spans").alias(found))
    joined = docs.join(spans, row, "left")
    text = F.when(F.col(found).isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col(found)))
    hidden = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.when(F.col(found).isNull(), F.col("n_chars")).otherwise(F.length("text")).cast("long"))
    return hidden.select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Puts the documents in the order of the mixture, so that every stretch of the files has the target weights.

    Texts do not matter here. A null source counts as one of its own.
    """
    docs, row = numbered(docs)
    place = unused(docs, "place")
    places = mix_sources(by_row(docs, row)).select(F.col("doc_id").alias(row), F.struct("turn", "slot").alias(place))
    return docs.join(places, row, "left").orderBy(place).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' token ids, as little-endian unsigned 32-bit integers, and their number.

    A null or empty text has the begin and end ids alone; a text of any length is encoded as a whole.
    """
    encoded = encode_documents(docs, model_path())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_alike),
    ("personal_data", hide_personal_data),
    ("source_mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents table of a folder; every stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, tables), name)
    return STAGES[-1][1](spark, docs, tables)
