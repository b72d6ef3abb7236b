"""Turn raw documents into a training corpus: select, deduplicate, decontaminate, mix and encode.

``STAGES`` lists the stages in order. Each takes the documents that its predecessor kept and
the folder of the other tables; all but the last return documents with their columns as
they were. ``run`` writes every stage's result before the next one reads it, so a lost
executor never sends the work back further than one stage.

Ids may be NULL or shared by different texts: verdicts belong to a row's content (id, text and
source), known by its 64-bit hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailmetrics.llm.importance import importance_sample
from mailmetrics.llm.jobs import END_OF_DOCUMENT, tokenizer_path
from mailmetrics.llm.minhash import near_duplicates
from mailmetrics.llm.mixing import mix_sources
from mailmetrics.llm.token_files import read_tokens, write_tokens
from mailmetrics.llm.winnowing import benchmark_overlap
from mailmetrics.session import new_run_dir
from mailmetrics.sources.files import write_once


CONTENT = ["doc_id", "text", "source"]
KEY = "content_key"


def _keyed(docs: DataFrame) -> DataFrame:
    # The hash passes over NULL, so it also takes in where those are.
    return docs.withColumn(KEY, F.xxhash64(*CONTENT, *(F.col(c).isNull() for c in CONTENT)))


def _keep(docs: DataFrame, verdicts: DataFrame, keep) -> DataFrame:
    keys = verdicts.where(keep).select(KEY).distinct()
    return _keyed(docs).join(keys, KEY, "left_semi").select(*docs.columns)


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the importance weights reject."""
    keyed = _keyed(docs)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality").join(keyed.select("doc_id", KEY), "doc_id")
    return _keep(docs, importance_sample(keyed, labels, id_column=KEY), F.col("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of equal rows."""
    return _keep(docs, near_duplicates(_keyed(docs), id_column=KEY), F.col("kept")).dropDuplicates(CONTENT)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items for a twentieth of their words or more."""
    return _keep(docs, benchmark_overlap(_keyed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column=KEY), ~F.col("contaminated"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their weights."""
    repeats = mix_sources(_keyed(docs), id_column=KEY).groupBy(KEY).agg(F.max("repeats").alias("times")).where("times > 0")
    return _keyed(docs).join(repeats, KEY).withColumn("time", F.explode(F.sequence(F.lit(1), "times"))).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and list its documents as read from them."""
    path = f"{new_run_dir(spark, 'training-corpus')}/corpus"
    write_tokens(docs, path, tokenizer_path(), END_OF_DOCUMENT)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality selection", select_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_by_weight),
    ("token files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the folder's ``documents`` through all stages and return the last one's listing."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_once(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
