"""Document quality rules with host-level verdicts.

Rules on repetition and length are computed for each document; failures are summed
by host, each host's failure rate is shrunk towards the overall rate with a beta
prior fitted to all hosts, and hosts that fail too often lose all their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm.common import WHITE_SPACE, WORD
from coursecast.llm.rates import shrunken_rates
from coursecast.plans.outputs import materialize

SYMBOLS = "#*$%&|<>"


def _left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def _right(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def _repeated_windows(words: Column) -> Column:
    """Sorted starts of the 3-word windows that a text has twice or more.

    Each window is one number: its hash above, its start below. Sorted, equal
    windows are neighbours, so a text takes n log n steps whatever it repeats.
    """
    n = F.size(words)
    bits = F.ceil(F.log2(n + 1)).cast("int")
    starts = F.sequence(F.lit(0), n - 3)
    window = lambda i: _left(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), bits).bitwiseOR(i.cast("long"))
    return F.when(n >= 4, F.sort_array(F.transform(starts, window)))


def document_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Counts that the rules use, one row per document.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``: characters
    that prose hardly has; ``n_dup_lines``: lines with a word that equal an earlier
    line; ``n_repeat_words``: words inside 3-word windows that occur twice or more.
    All are 0 for NULL and empty texts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    length = F.length(text)
    # the arrays get columns of their own, so that each is made once per document
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(host_col).alias("host"),
        (length - F.length(F.translate(text, WHITE_SPACE, ""))).alias("_spaces"),
        length.alias("_length"),
        (length - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0).alias("_lines"),
    )
    words = F.col("_words")
    rows = rows.select(
        "doc_id",
        "host",
        F.size(words).cast("long").alias("n_words"),
        (F.col("_length") - F.col("_spaces")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.ceil(F.log2(F.size(words) + 1)).cast("int").alias("_bits"),
        _repeated_windows(words).alias("_windows"),
    )
    windows, bits = F.col("_windows"), F.col("_bits")
    hashed = lambda i: _right(F.get(windows, i), bits)
    same = lambda x, i: F.coalesce(hashed(i - 1) == _right(x, bits), F.lit(False)) | F.coalesce(
        hashed(i + 1) == _right(x, bits), F.lit(False)
    )
    start = lambda x: x.bitwiseAND(_left(F.lit(1).cast("long"), bits) - 1)
    starts = F.sort_array(F.transform(F.filter(windows, same), start))
    rows = rows.select("doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", starts.alias("_starts"))
    starts = F.col("_starts")
    new_words = F.transform(starts, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(starts, i + 1) - x, F.lit(3).cast("long"))))
    repeated = F.coalesce(F.aggregate(new_words, F.lit(0).cast("long"), lambda total, x: total + x), F.lit(0).cast("long"))
    return rows.select("doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"))


def host_verdicts(failures: DataFrame, worst_rate: float = 0.5) -> DataFrame:
    """(``host``, ``failure_rate``, ``host_failed``) from documents' ``host`` and ``failed``.

    A host with few documents stays near the overall rate and one with many is
    judged by its own. NULL is a host too.
    """
    hosts = failures.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    rate = F.col("rate")
    return shrunken_rates(hosts).select("host", rate.alias("failure_rate"), (rate > worst_rate).alias("host_failed"))


def quality_rules(
    spark: SparkSession, docs: DataFrame, least_words: int = 50, most_repeated: int = 50, worst_rate: float = 0.5,
    id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
) -> DataFrame:
    """The measures of every document, ``base_failed``, its host's ``failure_rate`` and ``kept``.

    A document fails with fewer than ``least_words`` words, or with more than
    ``most_repeated`` percent of them in repeated 3-word windows. It is kept if it
    passes and its host's shrunken failure rate is at most ``worst_rate``. Every row
    gives one row; NULL and empty texts have no words and fail.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = materialize(spark, document_measures(docs, id_col, text_col, host_col).withColumn("base_failed", failed), "measures")
    hosts = host_verdicts(measured.select("host", F.col("base_failed").alias("failed")), worst_rate).withColumnRenamed("host", "_host")
    judged = measured.join(hosts, F.col("host").eqNullSafe(F.col("_host")))
    return judged.select(*measured.columns, "failure_rate", (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"))
