"""The operators applied to a folder of tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import language_model
from blotter.llm.collocations import collocations
from blotter.llm.decontaminate import find_items
from blotter.llm.frames import table
from blotter.llm.inner_products import greatest_products
from blotter.llm.licenses import find_licenses
from blotter.llm.main_text import extract_main_text
from blotter.llm.merkle import build_manifest, fold, proof_text, row_digest
from blotter.llm.near_duplicates import near_duplicates
from blotter.llm.packing import pack_documents
from blotter.llm.repeated_passages import remove_repeats
from blotter.llm.token_counts import count_tokens
from blotter.llm.toxicity import score_toxicity
from blotter.llm.urls import Rule, judge_urls

TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least 80 % of a benchmark item's shingles in one passage."""
    return find_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), containment=0.8)


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return find_licenses(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten greatest inner products of every hundredth embedding with all others, in steps of 1/1024."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = (
        table(spark, tables_dir, "embeddings")
        .where(F.col("embedding").isNotNull() & finite)
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    )
    return greatest_products(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def _remainder(parts: int) -> Column:
    """Deals documents out by their id, for holding some of them out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    labels = table(spark, tables_dir, "labels").where(_remainder(4) != 2)
    scores = score_toxicity(table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates(table(spark, tables_dir, "documents"), threshold=0.8)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that stand earlier in the corpus."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["past"] - run["start"])
    return remove_repeats(table(spark, tables_dir, "documents"), length=100).select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a word model of six sevenths of them."""
    documents = table(spark, tables_dir, "documents")
    model = language_model.fit(documents.where(_remainder(7) != 2))
    scores = language_model.score(documents, model)
    return scores.select("doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, each with its place."""
    return pack_documents(table(spark, tables_dir, "documents"), tokenizer_path(), 2048)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1024."""
    counts = count_tokens(table(spark, tables_dir, "documents"), tokenizer_path())
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof that it belongs to the corpus, tried on documents of which every seventh or so has been tampered with."""
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    leaf = row_digest(*fields)
    tampered = row_digest(*fields[:3], F.col("n_chars") + 1, fields[4])
    claimed = F.when(_remainder(7) == 0, tampered).otherwise(leaf)
    documents = table(spark, tables_dir, "documents")
    manifest = build_manifest(documents, F.col("lang"), F.col("doc_id"), leaf, keep=[F.col("doc_id"), claimed.alias("claimed")])
    proofs = manifest.proofs().withColumn("folded_root", fold(F.col("claimed"), F.col("proof")))
    return proofs.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(manifest.root).cast("string").alias("root"),
        F.sha2(proof_text(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.lit(manifest.root)).alias("verified"),
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(table(spark, tables_dir, "documents"), least=30, covered=80, top=2000)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep every web page by its address."""
    return judge_urls(table(spark, tables_dir, "pages"), URL_RULES)
