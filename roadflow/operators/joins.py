"""A lookup join that handles skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id

from roadflow.skew import SALT, SkewedGroups, is_broadcastable


def join_lookup(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table with unique keys, using a left, inner, semi or anti join.

    A lookup known to be small is broadcast. Otherwise a shuffle join is used, with hot keys
    salted across several partitions and only their lookup rows replicated.
    """
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    skewed_groups = SkewedGroups(rows, keys)
    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    salted_df = skewed_groups.spread(rows, by=spark_partition_id())
    return salted_df.join(skewed_groups.repeat(lookup), [*keys, SALT], how).drop(SALT)
