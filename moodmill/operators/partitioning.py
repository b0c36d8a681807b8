"""Parallelism and data skew helpers for small inputs, hot-key joins and top-N ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

MAX_BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 50_000
MAX_SALTS = 4096
MAX_HOT_KEYS = 10_000


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has too few partitions. Large scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def _size_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(kind, StringType):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(kind, ArrayType):
        element_size = _size_sql("element", kind.elementType)
        return f"24L + coalesce(aggregate({value}, 0L, (total, element) -> total + {element_size}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16L",
                *(_size_sql(f"{value}.{field.name}", field.dataType) for field in kind),
            ]
        )
    return "8L"


def _fits_broadcast(df: DataFrame) -> bool:
    row_bytes = " + ".join(
        _size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return (
        df.selectExpr(f"coalesce(sum(16 + {row_bytes}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left shuffle join, salting the hot keys of ``df`` to spread them across tasks.

    Only lookup rows for hot keys are replicated. ``salt_by`` names a column that varies within a key. Only the
    ``MAX_HOT_KEYS`` most frequent keys can be salted; any other key has at most ``1 / MAX_HOT_KEYS`` of the rows.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        df.groupBy(key_hash.alias("_key"))
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), "_key")
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "_key", f"least(ceil(count / {ROWS_PER_SALT}), {MAX_SALTS}) AS _salts"
        )
    )

    def add_salt(join_side: DataFrame, salt_expr: str) -> DataFrame:
        joined = join_side.withColumn("_key", key_hash).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        return (
            joined.fillna({"_salts": 1})
            .withColumn("_salt", F.expr(salt_expr))
            .drop("_key", "_salts")
        )

    salted_df = add_salt(df, f"pmod(xxhash64({salt_by}), _salts)")
    replicated_lookup = add_salt(lookup, "explode(sequence(0L, _salts - 1))")
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join skewed data to a lookup table, using a broadcast join if the table fits and a salted join otherwise.

    Estimating the lookup's size takes an extra scan, so it should be materialized.
    """
    if _fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, salt_by, how)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based rank in ``rank_col``. ``order`` must be a total order.

    Each group is pruned in parallel before a single task ranks it. Spark does this automatically for ``n`` up to
    ``windowGroupLimitThreshold``; above that, rows are first ranked within salted subgroups.
    """
    if n < 1:
        raise ValueError(f"at least one row must be asked for, got {n}")

    def select_top_n(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return candidates.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = select_top_n(df, *group_cols, F.pmod(F.xxhash64(*df.columns), MAX_SALTS))
    return select_top_n(df, *group_cols)
