"""Corpus jobs over the tables of a folder. Each takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgap.llm import decontaminate, filter_audit, html, languages, licences, manifest, mixing, packing, personal_data
from wattgap.llm import quality, simhash, site_quality, warc
from wattgap.llm.tables import stage_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _joined(values: Column) -> Column:
    return F.array_join(values, ",")


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages as WARC records, equal payloads once, and list the records as read back."""
    archives = warc.write_archives(_table(spark, base_dir, "pages"), stage_path(spark, "archives"))
    records = warc.read_archives(archives, payloads=False)
    number = lambda name: F.when(F.col(name) != "", F.col(name).cast("long"))
    return records.select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "url",
    )


def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count the personal data in every document and fingerprint where it stands."""
    found = personal_data.personal_spans(_table(spark, base_dir, "documents"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    listed = lambda spans: _joined(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)],
        F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def find_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tell of every document how many words it shares with benchmark items, and with which."""
    found = decontaminate.find_passages(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(_joined(F.col("items")), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def tokenizer_file() -> str:
    """The tokenizer that sequences are packed with, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4,096 tokens: one row for each piece."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), tokenizer_file(), ids=False)


def find_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices and identifiers in every document, and how freely it may be reused."""
    docs = _table(spark, base_dir, "documents")
    return docs.select("doc_id", licences.scan_licences(F.col("text")).alias("found")).select("doc_id", "found.*")


def extract_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    text = html.extract_text(F.col("html")).alias("text")
    return _table(spark, base_dir, "pages").select("page_id", "url", text).withColumn("n_chars", F.length("text").cast("long"))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the near-duplicate group it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, base_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def trusted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ids of documents that were labelled good and not toxic."""
    return _table(spark, base_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def apply_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    judged = quality.quality_rules(_table(spark, base_dir, "documents"), trusted_documents(spark, base_dir))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"
    )


def detect_document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a quarter of them, held out, is never learned from."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = languages.learn_languages(docs.where(~held_out))
    marked = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return languages.detect_languages(marked, model).select("doc_id", "held_out", "lang_pred", "score")


def score_document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document, from its text and from the site and language edition it comes from."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    return site_quality.score_documents(docs, labels, host=F.col("source"), section=F.col("lang"))


def prove_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prove every document part of the dataset, and find the documents whose length was changed afterwards.

    The change is made here, to about one document in seven, to show that
    its proof no longer leads to the root.
    """
    docs = _table(spark, base_dir, "documents")
    digest = lambda n_chars: manifest.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select(
        "doc_id", "lang", digest(F.col("n_chars")).alias("leaf"),
        F.when(tampered, digest(F.col("n_chars") + 1)).alias("tampered_leaf"),
    )
    proven = manifest.dataset_manifest(leaves, group="lang", order="doc_id", digest="leaf")
    folded = manifest.proven_root(F.coalesce("tampered_leaf", "leaf"), F.col("proof"))
    siblings = F.regexp_replace(F.array_join("proof", ""), "[^0-9a-f]", "")
    return proven.withColumn("folded_root", folded).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def audit_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five text filters removes from every source, in every order that they can be applied in."""
    return filter_audit.audit(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a training mix takes whose sources have weights of their own."""
    return mixing.mix(_table(spark, base_dir, "documents"))
