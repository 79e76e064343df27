"""Column profiling of any DataFrame: nulls, distinct values, frequencies, moments, quantiles.

Every profile is a single aggregation pass followed by an `unpivot` into one
row per column, so the work is spread over the input partitions and only
per-column results (a handful of rows) are combined at the end. Frequency
tables group by (column, value) with map-side partial aggregation, so a value
held by a third of all rows costs one partial row per task. Exact quartiles use
`percentile`, which keeps one counter per distinct value and therefore suits
low-cardinality columns such as years; `approx_quantiles` is the bounded-memory
alternative for anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def _is_blank(c: str) -> Column:
    return F.col(c).isNull() | F.col(c).cast("string").rlike(r"^\s*$")


def null_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: its data type, non-NULL count and NULL share of all rows."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(c).alias(c) for c in cols]
    wide = df.agg(*aggs)
    long = wide.unpivot(["_rows"], list(cols), "column", "non_null")
    dtype = F.create_map(*[F.lit(x) for c in cols for x in (c, types[c])])[F.col("column")]
    return long.select(
        "column",
        dtype.alias("data_type"),
        F.col("non_null").cast("bigint").alias("non_null"),
        F.when(F.col("_rows") > 0, (F.col("_rows") - F.col("non_null")) / F.col("_rows")).alias("null_share"),
    )


def blank_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: values that are neither NULL nor only white space, and the share of the rest."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.when(~_is_blank(c), F.lit(1))).alias(c) for c in cols
    ]
    long = df.agg(*aggs).unpivot(["_rows"], list(cols), "column", "non_null")
    return long.select(
        "column",
        F.col("non_null").cast("bigint").alias("non_null"),
        F.when(F.col("_rows") > 0, (F.col("_rows") - F.col("non_null")) / F.col("_rows")).alias("null_share"),
    )


def long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value) pairs with every value cast to text; NULL values kept."""
    return df.select(*[_text(c).alias(c) for c in cols]).unpivot([], list(cols), "column", "value")


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each distinct value per column, as text; NULL is one value of its own."""
    return long_values(df, cols).distinct()


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Frequency n and share of each non-NULL value per column.

    Totals per column are a second, tiny aggregate (one row per column) joined
    back by broadcast: its size is bounded by the number of profiled columns.
    """
    counts = long_values(df, cols).where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = counts.groupBy("column").agg(F.sum("n").alias("_total"))
    return counts.join(F.broadcast(totals), "column").select(
        "column", "value", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def top_values(counts: DataFrame, k: int = 5, buckets: int = 64) -> DataFrame:
    """The first k values per column by n descending, ties to the lower value; rank 1..k.

    Input is a frequency table (one row per distinct value). Ranking runs in two
    phases so that no task holds all distinct values of a column: first the top
    k within each hash bucket of values, then the top k among those
    candidates (at most k x buckets rows per column).
    """
    order = [F.desc("n"), F.asc("value")]
    bucket = F.pmod(F.xxhash64("value"), F.lit(buckets))
    local = Window.partitionBy("column", "_bucket").orderBy(*order)
    candidates = (
        counts.withColumn("_bucket", bucket)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
    )
    final = Window.partitionBy("column").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select("column", F.col("rank").cast("int").alias("rank"), "value", "n")
    )


def describe_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, distinct, top (most frequent, ties to the lowest) and freq per text column.

    NULL values stay in the frequency table as one group per column, so a
    column without any value still gets its row (count 0, top NULL).
    """
    counts = long_values(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("value").isNotNull()
    per_col = counts.groupBy("column").agg(
        F.sum(F.when(present, F.col("n")).otherwise(F.lit(0))).alias("count"),
        F.count("value").alias("distinct"),
        F.min(F.when(present, F.struct((-F.col("n")).alias("neg"), F.col("value")))).alias("t"),
    )
    return per_col.select(
        "column",
        F.col("count").cast("bigint").alias("count"),
        F.col("distinct").cast("bigint").alias("distinct"),
        F.col("t.value").alias("top"),
        (-F.col("t.neg")).cast("bigint").alias("freq"),
    )


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample stddev, min, interpolated quartiles and max per numeric column."""
    parts = []
    for c in cols:
        x = F.col(c).cast("double")
        q = F.percentile(x, [0.25, 0.5, 0.75])
        parts.append(
            df.agg(
                F.count(x).alias("count"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("stddev"),
                F.min(x).alias("min"),
                q.alias("q"),
                F.max(x).alias("max"),
            ).select(
                F.lit(c).alias("column"),
                F.col("count").cast("bigint").alias("count"),
                "mean",
                "stddev",
                "min",
                F.col("q")[0].alias("p25"),
                F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p75"),
                "max",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DESCRIBE_COLUMNS = ("column", "count", "distinct", "top", "freq", "mean", "stddev", "min", "p25", "p50", "p75", "max")


def describe_columns(df: DataFrame, text_cols: list[str], numeric_cols: list[str]) -> DataFrame:
    """One description row per column: text fields for text columns, moments for numeric ones."""
    text = describe_text(df, text_cols)
    for c in ("mean", "stddev", "min", "p25", "p50", "p75", "max"):
        text = text.withColumn(c, F.lit(None).cast("double"))
    num = describe_numeric(df, numeric_cols).select(
        "column",
        "count",
        F.lit(None).cast("bigint").alias("distinct"),
        F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("bigint").alias("freq"),
        "mean", "stddev", "min", "p25", "p50", "p75", "max",
    )
    return text.select(*DESCRIBE_COLUMNS).unionByName(num.select(*DESCRIBE_COLUMNS))


def numeric_stats(df: DataFrame, col: str) -> DataFrame:
    """Median (interpolated), mean, minimum, maximum and sample standard deviation of one column."""
    return df.agg(
        F.percentile(F.col(col).cast("double"), 0.5).alias("median"),
        F.avg(col).alias("mean"),
        F.min(col).alias("min"),
        F.max(col).alias("max"),
        F.stddev_samp(col).alias("stddev"),
    )


def counts_by_label(df: DataFrame, label: str, by: str, total_label: str = "all") -> DataFrame:
    """Rows per (label, by) plus one total row per label, from one `rollup` pass."""
    return (
        df.rollup(label, by)
        .agg(F.count(F.lit(1)).alias("n"), F.grouping(by).alias("_g_by"), F.grouping(label).alias("_g_label"))
        .where(F.col("_g_label") == 0)
        .select(
            label,
            F.when(F.col("_g_by") == 1, F.lit(total_label)).otherwise(F.col(by)).alias(by),
            "n",
        )
    )


def equal_width_histogram(values: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Counts of `col` in `bins` equal-width bins over [min, max]; empty bins included.

    The bounds are scalar subqueries of the same plan (no job runs while it is
    built, nothing passes through the driver); max falls in the last bin and a
    constant column puts every value in bin 1.
    """
    v = F.col(col).cast("double")
    stats = values.agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    width = (hi - lo) / F.lit(bins)
    bin_of = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((v - lo) * F.lit(bins) / (hi - lo)) + 1, F.lit(bins))
    ).cast("int")
    counts = values.where(F.col(col).isNotNull()).groupBy(bin_of.alias("bin")).agg(
        F.count(F.lit(1)).alias("people")
    )
    grid = values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("people"), F.lit(0)).cast("bigint").alias("people"),
    )


def approx_distinct(df: DataFrame, cols: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of non-NULL values per column (relative std. error `rsd`)."""
    wide = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
    return wide.unpivot([], list(cols), "column", "approx_distinct").select(
        "column", F.col("approx_distinct").cast("bigint").alias("approx_distinct")
    )


def approx_quantiles(df: DataFrame, col: str, probs: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch, rank error about 1/accuracy) as one row."""
    return df.agg(F.percentile_approx(col, probs, accuracy).alias("q"))


#: Sketches of 2 ** 14 registers: one standard deviation of a distinct count is below 1 %.
_SKETCH_SIZE = 14


def upload_profiles(lines: DataFrame, cols: list[str]) -> DataFrame:
    """Per upload and column: lines, non_null, and a sketch of the distinct values that can be merged with others."""
    wide = lines.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count(c).alias(f"n_{c}") for c in cols], *[F.hll_sketch_agg(c, _SKETCH_SIZE).alias(f"s_{c}") for c in cols])
    rows = [F.struct(F.lit(c).alias("column"), "lines", F.col(f"n_{c}").alias("non_null"), F.col(f"s_{c}").alias("sketch")) for c in cols]
    return wide.select("upload_id", F.inline(F.array(*rows)))


def profiles_so_far(profiles: DataFrame) -> DataFrame:
    """What `upload_profiles` says of each upload and all before it together, with distinct_values as an estimate."""
    so_far = Window.partitionBy("column").orderBy("upload_id").rowsBetween(Window.unboundedPreceding, 0)  # one row per upload
    return profiles.select(
        "upload_id", "column", F.sum("lines").over(so_far).alias("lines"), F.sum("non_null").over(so_far).alias("non_null"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("distinct_values"))
