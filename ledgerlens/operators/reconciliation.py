"""Compare two full deliveries of a table, repeated rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_deliveries(old: DataFrame, new: DataFrame, key: str = "row_id") -> DataFrame:
    """Every ``key`` whose rows are not the same in both deliveries.

    ``new`` has the columns of ``old``. Returns the key, ``change``, ``n_old``
    and ``n_new`` (its rows in each delivery) and ``changed_columns``. The
    change is 'added' or 'removed' if one delivery lacks the key, 'changed' if
    any column differs, else 'recounted'. For 'changed', the differing columns
    are listed in table order, joined by commas. Two nulls are equal, also as
    keys; row order does not matter.

    Only keys and 128-bit fingerprints of all rows are shuffled. Equal rows
    are counted before that, and cancel out; whole rows are looked up for the
    keys that are left.
    """
    columns = old.columns
    nulls = F.array(*[F.col(c).isNull() for c in columns])  # a hash passes over nulls
    prints = [F.xxhash64(nulls, *columns).alias("print_a"), F.xxhash64(F.lit(1), nulls, *columns).alias("print_b")]
    signed = old.select(key, *prints, F.lit(1).alias("n")).union(new.select(key, *prints, F.lit(-1).alias("n")))
    differing = signed.groupBy(key, "print_a", "print_b").agg(F.sum("n").alias("n")).where("n != 0").select(F.col(key).alias("differs")).distinct()

    both = old.select("*", F.lit(True).alias("is_old")).union(new.select(*columns, F.lit(False).alias("is_old")))
    rows = both.join(differing, F.col(key).eqNullSafe(F.col("differs")), "left_semi")

    def values(column: str, is_old: bool):
        return F.array_sort(F.collect_set(F.when(F.col("is_old") == is_old, F.struct(F.col(column).alias("value")))))

    others = [c for c in columns if c != key]
    found = rows.groupBy(key).agg(
        F.count_if("is_old").alias("n_old"), F.count_if(~F.col("is_old")).alias("n_new"),
        F.array_compact(F.array(*[F.when(values(c, True) != values(c, False), F.lit(c)) for c in others])).alias("differ"),
    )
    change = (
        F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed")
        .when(F.size("differ") > 0, "changed").otherwise("recounted")
    )
    return found.withColumn("change", change).select(
        key, "change", "n_old", "n_new", F.when(F.col("change") == "changed", F.array_join("differ", ",")).alias("changed_columns"))
