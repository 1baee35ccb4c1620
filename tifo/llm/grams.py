"""Word runs as Column expressions, for joins that stay in Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Everything in ASCII but digits and letters separates words.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_array(text: Column) -> Column:
    """Lower-cased words of a text; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATOR), "")


def with_grams(df: DataFrame, size: int, words: str = "words", name: str = "grams") -> DataFrame:
    """Add the hashes of all runs of ``size`` words in the array column ``words``, in order.

    The outer transform names the words once. Without it the optimiser may put
    the splitting of the text into the step that runs for every word.
    """
    def runs(found: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(1), F.size(found) - size + 1),
                             lambda i: F.xxhash64(*(F.element_at(found, i + place) for place in range(size))))
        return F.when(F.size(found) >= size, hashes).otherwise(F.array().cast("array<bigint>"))

    return df.withColumn(name, F.transform(F.array(words), runs)[0])
