"""Entry points ``job(spark, root)`` over the text tables stored as ``<root>/<table>.parquet``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketplane.llm import (
    alignment, contamination, labelled_pages, main_text, mixing, near_duplicates, personal_data, quality, repeats, token_files, tokens, topk, urls,
)
from marketplane.session import prepare, run_dir
from marketplane.sources.catalog import read_table

URL_RULES = [("net", "/", urls.BLOCK), ("example.net", "/en/", urls.ALLOW), ("example.com", "/de/", urls.BLOCK), ("org", "/fr/", urls.ALLOW)]


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the rule that fits its address best."""
    pages = read_table(prepare(spark), root, "pages", ["page_id", "url"])
    return urls.judge_urls(pages, spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = read_table(prepare(spark), root, "embeddings", ["vec_id", "embedding"])
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies each document belongs to, and which one of them stays."""
    return near_duplicates.near_duplicates(read_table(prepare(spark), root, "documents", ["doc_id", "text"]), percent=85)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words to take from every document so that the sources reach their target shares."""
    docs = read_table(prepare(spark), root, "documents", ["doc_id", "source", "text"])
    return mixing.mix_sources(docs, weights=(3, 1, 2), share=1.5, repeats=2.0)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, with a digest of the items' ids."""
    docs = read_table(prepare(spark), root, "documents", ["doc_id", "text"])
    found = contamination.find_contamination(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts of strict matches per kind, a digest of their places, and all spans found, per document."""
    docs = read_table(prepare(spark), root, "documents", ["doc_id", "text"])
    found = personal_data.find_personal_data(docs, personal_data.train_span_model(spark))
    names = F.array(*[F.lit(k) for k in personal_data.KINDS])
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    number = lambda i: F.size(F.filter("strict", lambda s: s["kind"] == i)).cast("long")
    return found.select("doc_id", *[number(i).alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS)],
                        F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of the ids, by checksum, is held out from training."""
    docs = read_table(prepare(spark), root, "documents", ["doc_id", "text"])
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    return quality.score_quality(docs, quality_rules(spark, root)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def quality_rules(spark: SparkSession, root: str) -> quality.RuleModel:
    """Rules learned from the labelled documents that aren't held out."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    labels = read_table(spark, root, "labels", ["doc_id", "quality"])
    training = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) != 1
    return quality.train_rules(docs, labels.withColumnRenamed("quality", "label").where(training))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(prepare(spark), root, "pages", ["page_id", "url", "html"])
    return main_text.extract_main_text(pages, main_text.train_page_model(labelled_pages.labelled_pages()))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without passages of 400 bytes or more that occur elsewhere, with its digest.

    ``kept`` holds the exact bytes and ``text`` the same as text; a character cut in half shows as U+FFFD there.
    """
    kept = repeats.remove_repeats(read_table(prepare(spark), root, "documents", ["doc_id", "text"]), length=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "kept",
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def redacted_token_counts(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document as it is and with personal data redacted; only text around redactions is encoded twice.

    ``vocabulary`` is a rank file, by default ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``.
    """
    ranks = Path(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()
    docs = read_table(prepare(spark), root, "documents", ["doc_id", "text"])
    found = personal_data.find_personal_data(tokens.count_tokens(docs, ranks), personal_data.train_span_model(spark))
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in personal_data.KINDS])
    edits = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["kind"]).alias("text")))
    return tokens.recount_tokens(found.withColumn("edits", edits), ranks).select(
        "doc_id", F.col("n_tokens_before").alias("n_tokens"), F.col("n_tokens").alias("n_tokens_redacted"), "n_encoded")


def _vocabulary(folder: str | None, name: str) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary correspond in every document.

    ``folder`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; by default it is the one named by ``TOKENIZER_DIR``.
    """
    docs = read_table(prepare(spark), root, "documents", ["doc_id", "text"])
    return alignment.align_vocabularies(
        docs, _vocabulary(folder, "byte_bpe_50k.json").read_text(), _vocabulary(folder, "piece_bpe_32k.model").read_bytes())


def stored_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write all documents as token files under the shared folder and return each one's place, length and checksum in them.

    ``folder`` holds ``word_bpe_49k.json``; by default it is the one named by ``TOKENIZER_DIR``.  Id 2 ends each document.
    """
    docs, path = read_table(prepare(spark), root, "documents", ["doc_id", "text"]), run_dir(spark, "token-files")
    token_files.write_token_files(docs, _vocabulary(folder, "word_bpe_49k.json").read_text(), path, end=2)
    return token_files.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
