"""The corpus jobs over a folder of tables, each with a compact result for every row.

A folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding, label), each as ``<folder>/<name>.parquet``. Tokenizer files lie in the
folder that the environment variable TOKENIZER_DIR names, unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from recline.llm.jaccard_join import jaccard_components
from recline.llm.line_dedup import drop_boilerplate_lines
from recline.llm.packing import pack_documents
from recline.llm.quality_rules import fails, rule_ledger
from recline.llm.secret_scan import PATTERNS, scan_secrets
from recline.llm.token_counts import count_tokens
from recline.llm.token_store import read_token_store, write_token_store
from recline.llm.toxicity import labelled_sample, score_toxicity, train_toxicity
from recline.llm.url_reputation import Rule, judge_urls, url_host
from recline.llm.vector_codes import vector_codes
from recline.session import run_dir

URL_RULES: list[Rule] = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_bpe(tokenizer_dir: str | None = None) -> str:
    """The path of the byte-level BPE vocabulary with 50,257 ids."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from labels outside a held-out quarter."""
    docs = table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    labels = table(spark, folder, "labels").where(~held_out)
    model = train_toxicity(labelled_sample(docs, labels))
    return score_toxicity(docs.select("doc_id", "text", "lang"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "is_toxic")


def stored_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as a token store, read it back and summarise each document's ids."""
    path = run_dir(spark, "tokens")
    write_token_store(table(spark, folder, "documents"), path, byte_bpe(tokenizer_dir), end_id=0)
    return read_token_store(spark, path, keep_ids=False)


def token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The number of bytes and tokens of every document, and whether it is longer than 512 tokens."""
    return count_tokens(table(spark, folder, "documents"), byte_bpe(tokenizer_dir), limit=512)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = scan_secrets(table(spark, folder, "documents"))

    def listed(spans: str) -> F.Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[number(kind) for kind, *_ in PATTERNS],
                        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences of at most 1024 tokens."""
    return pack_documents(table(spark, folder, "documents"), byte_bpe(tokenizer_dir), capacity=1024, end_id=2)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by fixed rules and its host's record of low-quality pages.

    A page's address ends in the id of the document made from it, which links
    pages to the quality labels.
    """
    pages = table(spark, folder, "pages")
    document = F.regexp_extract("url", r"://[^/?#]*/[^/?#]*/([0-9]+)", 1).try_cast("long")
    labels = table(spark, folder, "labels").select(F.col("doc_id"), (1 - F.col("quality")).alias("bad"))
    outcomes = pages.select(url_host(F.col("url")).alias("host"), document.alias("doc_id")).join(labels, "doc_id")
    return judge_urls(pages, outcomes.select("host", "bad"), URL_RULES)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines cut that its source repeats on too many pages."""
    return drop_boilerplate_lines(table(spark, folder, "documents").select("doc_id", "source", "text"),
                                  dropped_column="n_dropped")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document: four-word shingles, similarity 0.85 or more."""
    return jaccard_components(table(spark, folder, "documents"), size=4, percent=85)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding: eight parts, each the nearest of 16 codebook entries."""
    return vector_codes(table(spark, folder, "embeddings"), parts=8, entries=16, rounds=6, scale=4096)


def quality_verdicts(spark: SparkSession, folder: str, policy: str = "standard", out: str | None = None) -> DataFrame:
    """The measurements of every document and whether a quality policy keeps it.

    The ledger of measurements and failed rules is stored under ``out``, for
    other policies to be applied without reading texts again.
    """
    out = out or run_dir(spark, "quality_ledger")
    rule_ledger(table(spark, folder, "documents")).write.parquet(out)
    return spark.read.parquet(out).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails("basic").alias("base_failed"), (~fails("basic") & ~fails(policy)).alias("kept"), "failures")
