"""Complete jobs over the text tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.llm.decontamination import contamination
from tideflow.llm.html_text import extract_text
from tideflow.llm.language_model import score_documents
from tideflow.llm.packing import pack_documents
from tideflow.llm.quality_model import fit_quality_model, score_quality
from tideflow.llm.quality_rules import apply_quality_rules
from tideflow.llm.repeated_spans import remove_repeated_spans
from tideflow.llm.similar_sets import similar_groups
from tideflow.llm.tables import stored
from tideflow.llm.token_counts import redact, token_trees
from tideflow.llm.url_reputation import UrlRule, judge_urls
from tideflow.llm.vector_codes import compress_vectors
from tideflow.llm.web_archives import archive_pages
from tideflow.sources.tables import read_table

# E-mail addresses and card numbers, and what stands for them in training text. A search never starts or turns back
# inside a run of address characters, so long runs without an address take no longer than other text.
PERSONAL_DATA = {r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)+": "<email>", r"(?<!\d)\d{13,16}(?!\d)": "<card>"}
URL_RULES = [
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
]


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 35 or more words that occur elsewhere too.

    Returns doc_id, n_words, n_removed and the SHA-256 of the kept words joined by
    single spaces.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return remove_repeated_spans(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of at most 1024 tokens.

    Returns doc_id, piece, start, length, ids_crc32 (checksum of the packed ids),
    sequence_id and offset.
    """
    packed = pack_documents(read_table(spark, tables_dir, "documents"), length=1024, end_id=2)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents by a model that has not seen a fifth of the labels.

    Returns doc_id, held_out (the label was kept from the fit), score and predicted
    (1 for a score of at least 0.3).
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = score_quality(docs, fit_quality_model(docs.where(~held_out), labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of words, symbols and repetition of all documents and whether the quality rules keep them."""
    judged = apply_quality_rules(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that documents share with benchmark items in passages of 13 words.

    Returns doc_id, n_words, n_hit, n_items, the SHA-256 of the item ids (sorted and
    joined by commas) and contaminated: at least a twentieth of the words are shared.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the url of every page."""
    judged = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page, without what its site repeats around it."""
    texts = extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct 5-word shingles and near-duplicate group of every document."""
    groups = similar_groups(read_table(spark, tables_dir, "documents"), size=5, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log score of every document's words under a bigram model of all documents."""
    return score_documents(read_table(spark, tables_dir, "documents"))


def redacted_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document before and after e-mail addresses and card numbers are replaced.

    Returns doc_id, n_edits, n_before, n_after and n_encoded, the characters that had to
    be encoded again for the new count.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return redact(token_trees(docs), PERSONAL_DATA).select("doc_id", "n_edits", "n_before", "n_after", "n_encoded")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes of all embeddings: 16 parts with 64 codebook entries each.

    Returns vec_id, code (two hex digits per part), error, label_error (the error of all
    rows with the same label) and the SHA-256 of the codebooks.
    """
    codes, books = compress_vectors(read_table(spark, tables_dir, "embeddings"), parts=16, entries=64, rounds=2)
    codes = stored(codes, "vector_codes")
    labels = codes.groupBy(F.col("label").alias("l")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return codes.join(stored(labels, "label_errors"), F.col("label").eqNullSafe(F.col("l"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as read back from WARC archives that store equal pages once.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    """
    return archive_pages(read_table(spark, tables_dir, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
