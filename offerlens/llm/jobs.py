"""Corpus jobs: each applies one operator to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import (
    line_dedup, merkle_manifest, mixing, packing, page_archives, passages, piece_codec, secret_scan, simhash,
    source_divergence, top_k, toxicity, vector_groups,
)
from offerlens.llm.storage import table_in
from offerlens.session import new_run_dir

MODEL_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE = "byte_bpe_50k.json"


def is_held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def run_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table_in(spark, folder, "documents"))
    as_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", as_hex.alias("fingerprint"), "component_id")


def sized_documents(docs: DataFrame) -> DataFrame:
    """What the mix needs to know of each document."""
    return docs.select("doc_id", "source", mixing.word_count("text").alias("size"),
                       mixing.text_quality("text").alias("quality"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mixed = mixing.mix_sources(sized_documents(table_in(spark, folder, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size") + F.col("part")).alias("taken"), "copies")


def train_on_labels(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Toxicity model learned without the held-out documents."""
    return toxicity.train_toxicity(docs.where(~is_held_out()), labels.where(~is_held_out()))


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out."""
    docs = table_in(spark, folder, "documents")
    model = train_on_labels(docs, table_in(spark, folder, "labels"))
    scored = docs.select("doc_id", is_held_out().alias("held_out"),
                         toxicity.toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def read_model(path: str | None = None) -> bytes:
    """Content of a SentencePiece model file, by default that of ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encoding_digests(docs: DataFrame, model: bytes, *more: str) -> DataFrame:
    """Number and digest of each document's ids, and the digest of the text they decode to.

    ``more`` may name further results to return: ``c.ids`` or ``c.decoded``.
    """
    coded = docs.select("doc_id", piece_codec.encoded_and_decoded("text", model).alias("c"))
    listed = F.array_join(F.col("c.ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("c.ids").cast("long").alias("n_tokens"),
                        F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2(F.col("c.decoded"), 256).alias("decoded_sha256"), *more)


def run_piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return digests of both results."""
    return encoding_digests(table_in(spark, folder, "documents"), read_model())


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every document without lines that repeat an earlier line up to two edits."""
    docs = table_in(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Five best matches, among all vectors, of every vector whose id is divisible by 50."""
    return top_k.exact_top_k(table_in(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def secret_report(docs: DataFrame) -> DataFrame:
    """Number of secrets of each known kind, their digest, and all spans."""
    found = secret_scan.find_secrets(docs)

    def number(kind: str) -> Column:
        rank = secret_scan.KINDS.index(kind)
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")

    counts = map(number, ("assign", "access", "hex"))
    return found.select("doc_id", *counts, F.sha2(secret_scan.listed("base"), 256).alias("base_sha256"),
                        secret_scan.listed("spans").alias("spans"))


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(table_in(spark, folder, "documents"))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that stand earlier."""
    kept = passages.remove_repeated_passages(table_in(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def run_page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives and return what reading them back gives."""
    path = f"{new_run_dir(spark, 'page-archives')}/warc"
    page_archives.write_archives(page_archives.with_revisits(table_in(spark, folder, "pages")), path)
    return page_archives.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def run_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of links of every vector."""
    return vector_groups.near_duplicate_vectors(table_in(spark, folder, "embeddings"))


def run_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of each source lies from the others of its language, and its typical words."""
    return source_divergence.source_divergence(table_in(spark, folder, "documents"))


def received_copy_report(docs: DataFrame) -> DataFrame:
    """Check a received copy of the documents against the manifest of the originals.

    ``docs`` has the columns of documents and ``received``, the text that arrived.  Returns per document the
    digests of its row, of its source and of the dataset, that of its proof, and the root that the
    received row gives with this proof; a row is ``verified`` if both roots agree.
    """
    def digest(text: str) -> Column:
        return merkle_manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))
    leaves = docs.select("source", "doc_id", digest("text").alias("leaf"), digest("received").alias("changed"))
    return merkle_manifest.merkle_manifest(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle_manifest.siblings(), 256).alias("proof_sha256"),
        F.col("version_root").alias("folded_root"), (F.col("version_root") == F.col("root")).alias("verified"))


def read_tokenizer(path: str | None = None) -> str:
    """Content of a byte-level tokenizer file, by default that of ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def run_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(table_in(spark, folder, "documents"), read_tokenizer())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
