"""Job entry points that run the corpus operators on a data directory.

The directory contains ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html). Each job reads only
the tables it needs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tillwise.llm.decontamination import WINDOW_WORDS, with_benchmark_matches
from tillwise.llm.embedding_dedup import MIN_COSINE, embedding_groups
from tillwise.llm.html_extraction import with_main_text
from tillwise.llm.language_id import fit_language_model, with_languages
from tillwise.llm.licenses import with_license_findings
from tillwise.llm.packing import MAX_SEQUENCE_LENGTH, chunk_documents, pack_chunks
from tillwise.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, simhash_groups
from tillwise.llm.tables import read_corpus_table
from tillwise.llm.token_counts import with_token_counts
from tillwise.llm.token_files import read_token_files, write_token_files
from tillwise.llm.tokenization import TOKEN_ID_DTYPE
from tillwise.workspace import resolve_output_folder


def embedding_near_duplicates(
    spark: SparkSession, data_dir: str, *, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Group near-duplicate vectors within each label by cosine similarity; keep one per group."""
    return embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=min_cosine
    )


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the documents' token ids to binary files and return a manifest of their contents.

    The files are written to a new ``tokens`` subdirectory, then read back to get each document's
    offset, length and checksum.
    """
    tokens_dir = f"{resolve_output_folder(spark, output_dir)}/tokens"
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        documents, tokens_dir, tokenizer_path=tokenizer_path, end_id=end_id
    )
    n_tokens = (
        (octet_length("token_ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens")
    )
    return read_token_files(spark, tokens_dir).select(
        "doc_id", "start", n_tokens, _token_ids_checksum()
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, window: int = WINDOW_WORDS
) -> DataFrame:
    """Measure each document's verbatim overlap with the benchmark and summarize the matched items.

    ``items_sha256`` is the hash of the distinct item ids, sorted as strings and joined by commas.
    An item with a null id counts towards ``n_hit`` but not ``n_items`` or ``items_sha256``.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    overlap_df = with_benchmark_matches(documents, benchmark, window=window)
    item_ids = array_compact(col("matches.item_id").cast("array<string>"))
    distinct_item_ids = sort_array(array_distinct(item_ids))
    return overlap_df.select("doc_id", "overlap.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        size(distinct_item_ids).cast("long").alias("n_items"),
        sha2(array_join(distinct_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return simhash_groups(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_path: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than ``limit`` tokens."""
    documents = read_corpus_table(spark, data_dir, "documents")
    counts_df = with_token_counts(documents, tokenizer_path=tokenizer_path)
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict on all of them.

    The ``held_out`` third, selected by a checksum of the id, allows evaluation on unseen text.
    Documents with a null id are never held out.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % 3
    split_df = documents.withColumn("held_out", fold.eqNullSafe(1))
    predictions_df = with_languages(
        split_df, fit_language_model(split_df.filter(~col("held_out")))
    )
    n_languages = size("languages").alias("n_languages")
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", n_languages
    )


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_path: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Assign each document chunk a training sequence and offset, aiming for the fewest sequences.

    A checksum replaces each chunk's token ids, so the plan is small and cheap to shuffle.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = chunk_documents(
        documents, capacity=capacity, tokenizer_path=tokenizer_path
    )
    return pack_chunks(
        chunks.select("*", _token_ids_checksum()).drop("token_ids"), capacity=capacity
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's license notices, with their offsets and differences from the template.

    ``licenses`` is a comma-separated list of distinct SPDX identifiers, empty if there are none.
    """
    findings_df = with_license_findings(read_corpus_table(spark, data_dir, "documents"))
    licenses = array_join(sort_array(array_distinct("findings.license")), ",")
    n_findings = size("findings").cast("long").alias("n_findings")
    return findings_df.select(
        "doc_id", licenses.alias("licenses"), n_findings, "findings"
    )


def _token_ids_checksum() -> Column:
    return crc32("token_ids").alias("ids_crc32")
