"""The corpus operators applied to the standard tables under a root folder, one query for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapmap.session import run_dir
from gapmap.sources.tables import table
from llm.decontamination import find_benchmark_passages
from llm.language_model import score_texts
from llm.line_dedup import repeated_lines
from llm.near_duplicates import near_duplicates
from llm.packing import place_pieces, token_pieces
from llm.quality import judge_quality
from llm.repeated_passages import remove_repeated_passages
from llm.secrets import BASE_RULES, find_secrets
from llm.source_divergence import audit_sources
from llm.storage import written
from llm.token_files import read_token_files, write_token_files
from llm.url_trust import judge_urls

#: Ids in a training sequence, and the id that ends a document.
SEQUENCE_LENGTH, END_ID = 1024, 2


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a language model that never saw every seventh of them (by a hash of the id)."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    scored = score_texts(table(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         F.col("unigram_score").alias("base_score"), "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document and judge it by the quality rules; its source counts as its host."""
    judged = judge_quality(table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", F.size("boilerplate").alias("n_boilerplate_lines"), "n_left")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Give every document's tokens a place in training sequences; the ids themselves appear as a checksum."""
    pieces = token_pieces(table(spark, root, "documents"), tokenizer_file(), SEQUENCE_LENGTH, END_ID)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return place_pieces(written(pieces, "pieces"), SEQUENCE_LENGTH)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Report which documents hold passages of benchmark items, and how many words are affected."""
    docs, items = table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark")
    found = find_benchmark_passages(docs, items).select("doc_id", "found.*")
    ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove all passages of 35 words that occur more than once; what is left appears as a digest."""
    cut = remove_repeated_passages(table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles, and keep one of each group."""
    return near_duplicates(table(spark, root, "documents")).withColumnRenamed("component", "component_id")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Count the secrets of the base kinds in every document, and list the places of all kinds."""
    found = find_secrets(table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("secrets", lambda x: x["rank"] < len(BASE_RULES))
    return found.select("doc_id", *(count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's address."""
    return judge_urls(table(spark, root, "pages"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many lines it has and which of them repeat lines elsewhere in the corpus."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    counted = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0)).alias("n_lines"))
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return counted.join(repeated_lines(docs), "doc_id", "left").select(
        "doc_id", "n_lines", F.size(removed).alias("n_removed"), removed.alias("removed"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' ids, each ended by id 0, to token files and read them back; the ids appear as a checksum."""
    path = run_dir(spark, "token_files")
    write_token_files(table(spark, root, "documents"), path, tokenizer_file(), end=0)
    return read_token_files(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Compare the sources of each language with each other, and list the terms that set each source apart."""
    return audit_sources(table(spark, root, "documents"))
