"""Corpus jobs over a folder of Parquet tables, each as a function of (spark, base_dir)."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelift.llm.embedding_duplicates import near_duplicate_vectors
from storelift.llm.host_reputation import page_outcomes, url_verdicts
from storelift.llm.language_scores import language_scores
from storelift.llm.lexical_search import ranked_search
from storelift.llm.manifest import folded_root, row_digest, siblings_digest, write_manifest
from storelift.llm.mixing import mix_sources
from storelift.llm.near_duplicates import near_duplicates
from storelift.llm.packing import pack, token_pieces
from storelift.llm.token_files import encode_documents
from storelift.llm.top_inner_products import top_inner_products
from storelift.llm.toxicity import ToxicityModel, learn_from_labels, toxicity
from storelift.llm.warc import archive_pages
from storelift.llm.word_bpe import encode_words


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one to keep."""
    return near_duplicates(_table(spark, base_dir, "documents"))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of each document in newly written token files."""
    return encode_documents(_table(spark, base_dir, "documents"), tokenizer_file()).select(
        "doc_id",
        "start",
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = token_pieces(_table(spark, base_dir, "documents"), tokenizer_file(), 1024)
    return pack(pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens"), 1024)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources to target weights takes."""
    return mix_sources(_table(spark, base_dir, "documents"))


def learned_toxicity(spark: SparkSession, base_dir: str, docs: DataFrame) -> ToxicityModel:
    """Learned from the labelled documents outside the held-out fifth."""
    return learn_from_labels(docs, _table(spark, base_dir, "labels").where(~_held_out("doc_id", 5, 0)))


def _held_out(id_column: str, parts: int, part: int) -> Column:
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % parts == part, F.lit(False))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic, by a lexicon learned from the labels."""
    docs = _table(spark, base_dir, "documents")
    scored = toxicity(docs, learned_toxicity(spark, base_dir, docs))
    return scored.select("doc_id", _held_out("doc_id", 5, 0).alias("held_out"), "score", "predicted")


#: Verdicts that hold whatever a host's reputation; the longest fitting rule wins.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to keep each page, by rules for its URL or the reputation of its host."""
    pages = _table(spark, base_dir, "pages")
    outcomes = page_outcomes(pages, _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))
    return url_verdicts(pages, outcomes, URL_RULES)


def web_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page as it reads back from newly written archives, repeated payloads as references."""
    return archive_pages(_table(spark, base_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each embedding's links, its group of near copies, and whether it is the one to keep."""
    return near_duplicate_vectors(_table(spark, base_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_inner_products(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is under a model of six sevenths of the documents."""
    return language_scores(
        _table(spark, base_dir, "documents"), _held_out("doc_id", 7, 2), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's terms best."""
    return ranked_search(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), 10)


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's place in a Merkle manifest, and whether its proof holds after some texts were altered.

    The texts of about a fifth of the documents lose their capital letters after
    the manifest is written; a proof fails exactly where that changed a text.
    """
    values = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, base_dir, "documents").select("doc_id", "source", row_digest(*values, "text").alias("leaf"),
                                                       F.when(altered, row_digest(*values, lowered)).alias("altered_leaf"))
    manifest = write_manifest(docs, "source", "doc_id", "leaf")
    root = F.lit(manifest.root).cast("string")
    proofs = manifest.proofs().select(
        "row.doc_id",
        "row.leaf",
        "subroot",
        root.alias("root"),
        siblings_digest(F.col("path")).alias("proof_sha256"),
        folded_root(F.coalesce("row.altered_leaf", "row.leaf"), F.col("path")).alias("folded_root"),
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checksums of each document's token ids and of the text that they decode to."""
    encoded = encode_words(_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
