"""Group spelling variants: words that differ by one character, found by permuterm rotations.

A word with a mark at its end is turned so that each of its characters comes last in
one rotation. Without that character, two words that differ only there begin alike, and so
does the whole rotation of the word that lacks it. Sorting all rotations brings these side
by side, so one scan of each prefix finds a word's neighbours without comparing pairs. A prefix
has at most one word for each character of the alphabet, and one more.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailmetrics.session import new_run_dir
from mailmetrics.sources.files import write_once

RUN = "[A-Za-zÀ-ÿ]+"
MARK = "$"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every run of Latin letters in the texts, as often as it occurs: ``id`` and ``run``, A-Z in lower case."""
    text = F.translate(text_column, _CAPITALS, _SMALL)
    return documents.select(F.col(id_column).alias("id"), F.explode(F.regexp_extract_all(text, F.lit(RUN), F.lit(0))).alias("run"))


def count_words(runs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and its count ``n``, for words long and frequent enough."""
    return runs.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _rotations(words: DataFrame) -> DataFrame:
    """Each word once whole and once without each of its characters, by the prefix that it shares.

    A whole word starts a rotation at each of its characters. ``lacks`` says that the word
    counts as longer by one character than the whole word of its prefix; in a run of equal
    characters only the last does, as leaving out any of them gives the same word.
    """
    at = F.col("at")
    word, size = F.col("word"), F.length("word")
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(1), size + 1)).alias("at"))
    before, after = F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, size)
    here = F.substring(word, at, F.lit(1))
    whole = turned.select("word", "n", F.concat(F.substring(word, at, size), F.lit(MARK), before).alias("prefix"),
                          F.lit(True).alias("whole"), F.lit(False).alias("lacks"))
    without = turned.where(at <= size).select("word", "n", F.concat(after, F.lit(MARK), before).alias("prefix"),
                                              F.lit(False).alias("whole"), (here != F.substring(word, at + 1, F.lit(1))).alias("lacks"))
    return whole.union(without)


def neighbours(words: DataFrame) -> DataFrame:
    """For each word with a neighbour: ``n_near``, how many there are, and the most frequent, ``near`` and ``near_n``."""
    def count(flag):
        return F.size(F.filter("members", lambda m: m[flag]))

    # The most frequent member comes first, and equals are in code-point order.
    scanned = (_rotations(words).groupBy("prefix").agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("minus"), "word", "whole", "lacks"))).alias("members"))
               .where(F.size("members") > 1)
               .select(F.explode("members").alias("member"), F.col("members")[0].alias("first"), F.col("members")[1].alias("second"),
                       count("whole").alias("wholes"), count("lacks").alias("longer"), F.size("members").alias("size")))
    others = F.col("size") - F.col("wholes") - 1
    near = F.when(F.col("member.whole"), F.col("longer")).when(F.col("member.lacks"), others + F.col("wholes")).otherwise(others)
    best = F.when(F.col("member.word") == F.col("first.word"), F.col("second")).otherwise(F.col("first"))
    return (scanned.select("member.word", near.cast("long").alias("near"), F.struct(best.minus.alias("minus"), best.word.alias("word")).alias("best"))
            .groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
            .select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.minus")).alias("near_n")))


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Lead each word to the spelling that it is most likely a variant of.

    ``words`` has distinct words and their counts ``n`` (other columns are not read; rows with
    NULL in either are left out). Two words are near if one inserted, deleted or replaced
    character turns one into the other. Returns ``word``, ``form`` (its most frequent near word,
    the first in code-point order of equals, if that is at least ``times`` as frequent, else
    NULL), ``root`` (where following forms ends; the word itself without a form), ``n``, ``n_near``
    and ``form_n``. No words give no rows.
    """
    if times < 2:
        raise ValueError("forms must be at least twice as frequent, or following them may not end")
    spark = words.sparkSession
    folder = new_run_dir(spark, "spelling")
    words = write_once(words.select("word", F.col("n").cast("long").alias("n")).dropna(), f"{folder}/words")
    variant = F.col("near_n") >= times * F.col("n")
    linked = words.join(neighbours(words), "word", "left").select(
        "word", F.when(variant, F.col("near")).alias("form"), F.coalesce(F.when(variant, F.col("near")), "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(variant, F.col("near_n")).alias("form_n"))
    linked = write_once(linked, f"{folder}/0")
    # Counts double along a chain of forms, which bounds its length; each turn doubles the steps taken.
    most = linked.agg(F.max("n")).first()[0] or 1
    for turn in range(1, math.ceil(math.log2(math.log2(most) + 1)) + 1):
        ahead = linked.where("form is not null").select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        linked = write_once(linked.join(ahead, "root", "left").select(
            "word", "form", F.coalesce("beyond", "root").alias("root"), "n", "n_near", "form_n"), f"{folder}/{turn}")
    return linked
