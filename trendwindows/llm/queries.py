"""The corpus operators applied to the stored tables ``documents``, ``pages`` and ``labels``.

Each function takes ``(spark, tables_dir)``, runs its operator with production
parameters over a whole table and returns a row for each input row (or piece) with
digests of what the operator produced.  Tokenizer files are read from the folder named
by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwindows.llm import common_lines, divergence, fingerprints, near_dedup, packing, passage_dedup, prefix_bpe, repetition, token_files, url_filter, warc
from trendwindows.llm.encoding import read_tokenizer
from trendwindows.llm.storage import documents, labels, pages
from trendwindows.session import fresh_path

URL_RULES = (
    url_filter.Rule("org/", "allow"),
    url_filter.Rule("example.org/es/", "block"),
    url_filter.Rule("example.org/en/1", "block"),
    url_filter.Rule("com/fr/", "allow"),
    url_filter.Rule("com/de/", "block"),
)


def tokenizer_file(name: str) -> str:
    """Text of a tokenizer file in the folder ``TOKENIZER_DIR``."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, repetition and the verdict of the quality rules for every document."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return repetition.quality_rules(docs).select(
        "doc_id",
        *[F.col(f"quality.{n}") for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        *[F.col(f"quality.{n}") for n in ("base_failed", "kept", "covered_words", "longest_repeat")],
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document in freshly written token files."""
    path = fresh_path(spark, "token-files")
    docs = documents(spark, tables_dir)
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.with_checksums(token_files.read_token_files(spark, path)).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into pieces and packed into sequences of 2048 tokens."""
    docs = documents(spark, tables_dir)
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, with_ids=False)


def encoded_and_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as checksums."""
    docs = documents(spark, tables_dir)
    codec = prefix_bpe.text_digests(tokenizer_file("word_bpe_49k.json"))
    return docs.select("doc_id", codec(F.col("text")).alias("digests")).select("doc_id", "digests.*")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back."""
    folder = fresh_path(spark, "warc")
    manifest = warc.write_archives(pages(spark, tables_dir), folder)
    records = warc.read_archives(spark, folder, manifest)
    return records.withColumns({c: F.col(c).cast("bigint") for c in ("page_id", "refers_to")})


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict for the URL of every page."""
    return url_filter.judge_urls(pages(spark, tables_dir), URL_RULES)


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced copy, with their likeness."""
    return fingerprints.compare_with_edits(documents(spark, tables_dir))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on pairs of words."""
    return near_dedup.near_duplicates(documents(spark, tables_dir), width=2)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occurred before."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = passage_dedup.remove_repeats(docs)
    counts = [F.col(f"passages.{c}") for c in ("n_bytes", "n_removed", "n_spans")]
    return found.select("doc_id", *counts, F.sha2("passages.kept", 256).alias("kept_sha256"))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that stand in 10 or more of them."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    drop = common_lines.without_common_lines(common_lines.build_line_index(docs))
    rows = docs.select("doc_id", drop("text").alias("lines"))
    return rows.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every source of documents, how far its wording is from the others, and its typical terms."""
    return divergence.source_divergence(documents(spark, tables_dir))
