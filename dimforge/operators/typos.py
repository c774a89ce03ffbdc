"""Pairs of names that differ by a slip of typing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(names: Column) -> Column:
    """Every text in an array without each of its characters in turn."""
    return F.array_distinct(F.flatten(F.transform(names, lambda n: F.transform(
        F.sequence(F.lit(1), F.char_length(n)), lambda i: F.concat(
            F.substring(n, F.lit(1), i - 1), F.substring(n, i + 1, F.char_length(n)))))))


def similar_names(names: DataFrame, column: str = "name") -> DataFrame:
    """All pairs of different names at an edit distance of at most 2 that is no more than a fifth of
    the longer name: name_a, name_b (in order) and distance.

    Two texts within distance d become equal when at most d characters are taken out of each.  So
    names are filed under all their shortened forms, pairs are sought within a file, and the distance
    is then checked: no pair is missed, wherever the slip is, and unlike names rarely meet."""
    own = names.select(F.col(column).alias("name")).dropna().distinct()
    length = F.char_length("name")
    whole = F.array("name")
    once = _shortened(whole)
    # The partner may be longer by the distance, so shorter names than 5 and 10 take part.
    forms = F.when(length >= 8, F.concat(whole, once, _shortened(once))).when(length >= 4, F.concat(whole, once))
    filed = own.select("name", F.explode(F.array_distinct(forms)).alias("form")).select("name", F.xxhash64("form").alias("file"))
    pairs = filed.select(F.col("name").alias("name_a"), "file").join(
        filed.select(F.col("name").alias("name_b"), "file"), "file").where("name_a < name_b").select("name_a", "name_b").distinct()
    longer = F.greatest(F.char_length("name_a"), F.char_length("name_b"))
    return pairs.withColumn("distance", F.levenshtein("name_a", "name_b")).where(
        (F.col("distance") <= 2) & (5 * F.col("distance") <= longer))
