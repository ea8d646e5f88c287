"""Column profiles, estimates and reports over ingested tables.

Every profile is one pass of aggregations over the table: Spark combines the
per-partition partial results (counts, min/max, HyperLogLog++ sketches), so
the cost grows with the data but the state per column stays constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relative standard deviation of the distinct-count sketch.
APPROX_DISTINCT_RSD = 0.01


def range_partition_plan(df: DataFrame, key: str, n: int) -> DataFrame:
    """Equal-width ranges over ``key`` (as a partitioned JDBC read would use) with row counts.

    The bounds are two scalars from one aggregation; the counts are a
    partial aggregation on the computed range number, so every executor
    reduces its rows to at most ``n`` counters before the shuffle.
    """
    spark = df.sparkSession
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return spark.createDataFrame([], "partition int, lower bigint, upper bigint, n_rows bigint")
    width = -(-(hi - lo + 1) // n)
    parts = spark.range(n).select(F.col("id").cast("int").alias("partition"))
    plan = parts.select(
        "partition",
        (F.lit(lo) + F.col("partition") * F.lit(width)).cast("bigint").alias("lower"),
        (F.lit(lo) + (F.col("partition") + 1) * F.lit(width)).cast("bigint").alias("upper"),
    )
    counts = (
        df.where(F.col(key).isNotNull())
        .select(F.expr(f"CAST((`{key}` - {lo}) DIV {width} AS INT)").alias("partition"))
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return plan.join(counts, "partition", "left").select(
        "partition", "lower", "upper", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )


def account_daily_net(current: DataFrame) -> DataFrame:
    currency = F.upper(F.trim(F.col("currency")))
    return current.groupBy("account_id", F.to_date("created_at").alias("day"), currency.alias("currency")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum("amount").cast("decimal(28,2)").alias("net")
    )


def stale_entries(current: DataFrame, target: DataFrame) -> DataFrame:
    """Entries whose incremental copy is missing or older than the source's latest version."""
    tgt = target.groupBy("entry_id").agg(F.count(F.lit(1)).alias("n"), F.max("updated_at").alias("tgt_updated_at"))
    j = current.select("entry_id", F.col("updated_at").alias("src_updated_at")).join(tgt, "entry_id", "left")
    status = F.when(F.col("n").isNull(), "missing").when(F.col("tgt_updated_at") < F.col("src_updated_at"), "stale")
    return j.select("entry_id", status.alias("status"), "src_updated_at", "tgt_updated_at").where(
        F.col("status").isNotNull()
    )


def approx_distinct(df: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null values of every column.

    Each column value is reduced to a 64-bit hash and the columns are stacked
    into (column_name, hash) rows, so one HyperLogLog++ sketch per column is
    built with partial aggregation and merged after the shuffle.
    """
    hashed = [
        F.struct(F.lit(c).alias("column_name"),
                 F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))).alias("h"))
        for c in df.columns
    ]
    stacked = df.select(F.explode(F.array(*hashed)).alias("s")).select("s.*")
    return stacked.groupBy("column_name").agg(
        F.approx_count_distinct("h", rsd).cast("bigint").alias("approx_distinct")
    )


def _render(field: T.StructField) -> F.Column:
    c = F.col(f"`{field.name}`")
    t = field.dataType
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def profile(df: DataFrame) -> DataFrame:
    """Nulls, exact distinct values, min and max (typed order, rendered as text) per column."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"n__{f.name}"),
            F.count_distinct(c).alias(f"d__{f.name}"),
            F.min(c).alias(f"lo__{f.name}"),
            F.max(c).alias(f"hi__{f.name}"),
        ]
    wide = df.agg(*aggs)
    rendered = wide.select(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"`n__{f.name}`").cast("bigint").alias("null_count"),
                F.col(f"`d__{f.name}`").cast("bigint").alias("distinct_count"),
                _render(T.StructField(f"lo__{f.name}", f.dataType)).alias("min_value"),
                _render(T.StructField(f"hi__{f.name}", f.dataType)).alias("max_value"),
            ).alias(f"p{i}")
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return rendered.select(F.explode(F.array(*rendered.columns)).alias("p")).select("p.*")


def sample_rows(table: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row of a stored table with probability ``fraction``, repeated rows independently.

    The draw depends only on the seed and on the row's place in its file, so
    the same files give the same rows however Spark splits or orders them.
    """
    draw = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed)), F.lit(1 << 32))
    return table.where(draw < int(fraction * (1 << 32)))
