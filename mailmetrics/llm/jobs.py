"""Jobs over a folder of document tables; each takes ``(spark, data_dir)`` and returns its report.

The operators in this package give texts, spans and files; the reports here name the
documents and give counts and digests, so two runs or two systems can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailmetrics.llm import personal_data, toxicity
from mailmetrics.llm.alignment import link_statistics
from mailmetrics.llm.byte_pairs import decode_tokens, encode_texts
from mailmetrics.llm.importance import importance_sample
from mailmetrics.llm.knn import top_matches
from mailmetrics.llm.minhash import near_duplicates
from mailmetrics.llm.mixing import mix_sources
from mailmetrics.llm.repeats import remove_repeats
from mailmetrics.llm.token_files import read_tokens, write_tokens
from mailmetrics.llm.warc import capture_histories, write_archives
from mailmetrics.llm.winnowing import benchmark_overlap
from mailmetrics.session import new_run_dir

END_OF_DOCUMENT = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in ``folder`` (default: the one ``TOKENIZER_DIR`` names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share four fifths of their word pairs, and keep the first of each group."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Say which documents repeat benchmark items and how many of their words do."""
    found = benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token files and list what the files hold."""
    path = f"{new_run_dir(spark, 'token-corpus')}/corpus"
    write_tokens(_table(spark, data_dir, "documents"), path, tokenizer_path(), END_OF_DOCUMENT)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources by weight into a corpus as large as the documents."""
    return mix_sources(_table(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the captures as the archives' merged index has them.

    The pages carry no crawl time, so their ids, taken as seconds, stand in for it.
    """
    path = f"{new_run_dir(spark, 'page-archive')}/archives"
    pages = _table(spark, data_dir, "pages")
    write_archives(pages.select(F.col("page_id").alias("capture_id"), "url", F.col("html").alias("payload"),
                                F.timestamp_seconds(F.pmod("page_id", F.lit(10 ** 9))).alias("captured_at")), path)
    return capture_histories(spark, path).select(
        F.col("capture_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh all documents by how much they are like labelled good ones, and draw the best."""
    return importance_sample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity; a quarter of the ids is held out from learning."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit(documents, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return top_matches(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64.0)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in all documents; counts and ``base_sha256`` are of the exact patterns."""
    documents = _table(spark, data_dir, "documents")
    found = personal_data.personal_data(documents, personal_data.fit(documents))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter(base, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.by_pattern)
    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 200 bytes and more that occur twice, and say how much is left."""
    found = remove_repeats(_table(spark, data_dir, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers over all documents and say how usual each document's token links are."""
    links = link_statistics(_table(spark, data_dir, "documents"), tokenizer_path(), tokenizer_path(name="piece_bpe_32k.model"))
    return links.withColumnRenamed("digest", "groups_sha256")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents with a tokenizer for many languages, decode the ids, and give digests of both."""
    ranks = tokenizer_path(name="byte_bpe_multi_50k.tiktoken")
    decoded = decode_tokens(encode_texts(_table(spark, data_dir, "documents"), ranks), ranks)
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",").cast("binary")
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))
