"""Look up company names that may have been mistyped.

Two names with at most one typing error between them become equal when at most one character is
dropped from each. So every name is listed under itself and under what is left when each of its
characters is dropped, and only names that meet there are compared. A text can only meet names
that are one character longer or equal, so no meeting place grows with the table.

The lists hold a row per character of each name, far more than the size of the tables suggests. So
they are joined by a shuffle, whatever size Spark expects of them, and never sent whole to every task.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without(name: Column, place: Column) -> Column:
    """``name`` without the character at ``place``, counted from 1; the whole name for 0."""
    rest = F.concat(F.substring(name, F.lit(1), place - 1), F.substring(name, place + 1, F.length(name)))
    return F.when(place == 0, name).otherwise(rest)


def _listed(names: DataFrame, name: str, plain: str, dropped: str) -> DataFrame:
    """Each name under the hashes of itself and of all it becomes with a character dropped."""
    folded = names.select(name, F.translate(name, ascii_uppercase, ascii_lowercase).alias(plain)).where(F.col(name).isNotNull()).distinct()
    places = folded.select(name, plain, F.explode(F.sequence(F.lit(0), F.length(plain))).alias(dropped))
    return places.withColumn("key", F.xxhash64(_without(F.col(plain), F.col(dropped))))


def look_up_names(typed: DataFrame, companies: DataFrame) -> DataFrame:
    """Every pair of a ``typed_name`` and a ``company`` that are equal (errors 0) or one typing error apart (1).

    An error is a character too many, missing or wrong, or two neighbours swapped. The letters A-Z
    equal a-z. Null names match nothing; repeated names count once.
    """
    met = _listed(typed, "typed_name", "a", "i").join(_listed(companies, "company", "b", "j").hint("merge"), "key")
    same_rest = _without(F.col("a"), F.col("i")) == _without(F.col("b"), F.col("j"))
    swapped = (F.abs(F.col("i") - F.col("j")) == 1) & (F.substring("a", F.col("i"), F.lit(1)) == F.substring("b", F.col("j"), F.lit(1)))
    one_error = (F.col("i") == 0) | (F.col("j") == 0) | (F.col("i") == F.col("j")) | swapped
    return met.where(same_rest & one_error).select("typed_name", "company", F.when(F.col("a") == F.col("b"), 0).otherwise(1).alias("errors")).distinct()
