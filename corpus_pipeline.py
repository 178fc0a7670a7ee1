"""From raw documents to training sequences.

Each stage takes what the one before kept.  All but the last return the
columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.decontaminate import find_items
from blotter.llm.frames import cut_lineage, table
from blotter.llm.near_duplicates import near_duplicates
from blotter.llm.packing import pack_documents
from blotter.llm.queries import tokenizer_path
from blotter.llm.repeated_passages import remove_repeats
from blotter.llm.toxicity import score_toxicity
from blotter.session import new_run_dir

#: Documents from this toxicity score on are dropped.
TOXIC = 0.5

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_ids(stage: Stage) -> Stage:
    """Let a stage treat documents without an id like all others.

    Within the stage each has an id of its own, behind all given ones, so
    that of equal texts the one with a given id is kept.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        unnamed = "_".join(["unnamed", *docs.columns])  # longer than any column's name, so unlike all of them
        own = (F.lit((1 << 63) - 1) - F.monotonically_increasing_id()).alias("doc_id")
        rest = [name for name in docs.columns if name != "doc_id"]
        # Stored, since the ids could differ when they are made again.
        bare = cut_lineage(docs.where("doc_id is null").select(own, *rest, F.lit(True).alias(unnamed)))
        named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), *rest, F.lit(False).alias(unnamed))
        given = F.when(~F.col(f"`{unnamed}`"), F.col("doc_id")).cast(docs.schema["doc_id"].dataType).alias("doc_id")
        return stage(spark, named.union(bare), sf_dir).withColumn("doc_id", given).select(*docs.columns)

    return run_stage


@with_ids
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that their nearest labelled examples mark as toxic."""
    toxic = score_toxicity(docs, table(spark, sf_dir, "labels")).where(F.col("score") >= TOXIC).select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


@with_ids
def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the least id of each class of near-duplicates."""
    kept = near_duplicates(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


@with_ids
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that stand earlier in the corpus; documents stay, if need be with an empty text."""
    kept = remove_repeats(docs, whole_characters=True).select("doc_id", F.col("kept").cast("string").alias("text"))
    cut = docs.drop("text", "n_chars").join(kept, "doc_id").withColumn("n_chars", F.length("text"))
    return cut.select(*(F.col(name).cast(kind).alias(name) for name, kind in docs.dtypes))


@with_ids
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_items(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of at most 2048."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored in the shared folder and read again."""
    docs = table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
