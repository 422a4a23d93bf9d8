"""Prepare a corpus for training: five stages over a table of documents.

Each stage is a function of (spark, docs, tables_dir) that returns a DataFrame;
``run`` writes every stage's result as Parquet and reads it back for the next.
All but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_benchmark_passages
from tillroll.llm.language_id import UNKNOWN, identify_language, learn_languages
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.piece_codec import encode_texts
from tillroll.llm.secret_scan import find_secrets, learn_strings, redact_secrets
from tillroll.session import work_dir
from tillroll.sources.storage import checkpoint_table


def _set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The documents with all columns that the operators don't read renamed, so
    that none is replaced by an operator's result, and the columns that name them back."""
    names = {c: c if c in ("doc_id", "text", "lang") else f"own_{k}" for k, c in enumerate(docs.columns)}
    return docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items())), [F.col(n).alias(c) for c, n in names.items()]


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in no known language: those without text or letters. The
    others get the language found; where no language can be learned, because no
    document has one, all documents with letters stay as they are."""
    languages = learn_languages(docs)
    if not languages[0]:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    docs, own = _set_aside(docs)
    found = identify_language(docs, languages).filter(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(own)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: that with the least
    id, or any one if none has an id. Rows are judged by their own text, whether
    they share an id or have none, and of equal rows one stays. Texts without
    words are nobody's duplicates and all stay."""
    docs, own = _set_aside(docs)
    # Written once, so that every later step sees the same numbers.
    rows = checkpoint_table(docs.withColumn("row", F.monotonically_increasing_id()), f"{work_dir(spark, 'rows')}/rows")
    groups = near_duplicates(rows, "row").select("row", "component_id").join(rows.select("row", "doc_id"), "row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")).alias("first"))
    dropped = groups.select("row").join(first.select(F.col("first.row").alias("row")), "row", "left_anti")
    return rows.join(dropped, "row", "left_anti").select(own)


def no_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    docs, own = _set_aside(docs)
    found = find_benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.filter("n_hit = 0").select(own)


def no_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mark and keeps every document. A column
    ``n_chars`` gets the new lengths."""
    aside, own = _set_aside(docs)
    found = redact_secrets(find_secrets(aside, learn_strings(aside))).select(own)
    if "n_chars" not in docs.columns:
        return found
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of every text, ready for training."""
    return encode_texts(docs).select("doc_id", "lang", "source", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", no_benchmarks),
    ("secrets", no_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; returns what the last one wrote."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = checkpoint_table(stage(spark, docs, tables_dir), f"{folder}/{k}")
    return docs
