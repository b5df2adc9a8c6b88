"""Data profile of a table: size, schema, missing values, distributions, cardinality.

Per-column results are long tables, one row per profiled column in table
order. Statistics over many columns are computed in one aggregate and then
reshaped, so a profile of a wide table costs one pass, not one per column.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import (
    is_missing,
    price_band,
    price_band_order,
    safe_rate,
    top_category,
    usable_price,
)
from shoplens.operators.quantiles import exact_quantiles
from shoplens.operators.reports import conversion_rates, funnel_stages, type_brand_counts, with_total
from shoplens.operators.transforms import equal_rows_together, filter_has_category, head_rows, sample_rows, sort_report, top_k

FLOATING = (T.DoubleType, T.FloatType)
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

# Text that reads wholly as a plain decimal number, e.g. '42', '-0.5', '.25'.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _long_table(one_row: DataFrame, columns, fields: dict[str, str]) -> DataFrame:
    """Reshape a one-row aggregate with ``{field}__{i}`` columns into one row per column."""
    structs = []
    for i, name in enumerate(columns):
        parts = [F.lit(name).alias("column_name")]
        parts += [F.col(f"{f}__{i}").cast(t).alias(f) for f, t in fields.items()]
        structs.append(F.struct(*parts))
    return one_row.select(F.inline(F.array(*structs)))


def one_row(parts: Callable) -> Callable:
    """Make a report of ``parts``, which returns aggregates and a function that shapes their one row.

    The report keeps them as ``parts``, so that ``in_one_pass`` can compute several reports together.
    """

    @wraps(parts)
    def report(df: DataFrame, *args, **kwargs) -> DataFrame:
        aggs, shape = parts(df, *args, **kwargs)
        return shape(df.agg(*aggs))

    report.parts = parts
    return report


def in_one_pass(df: DataFrame, *reports: Callable) -> dict[str, DataFrame]:
    """Compute ``one_row`` reports in a single aggregate, at call time; only its one row reaches the driver."""
    parts = {r.__name__: r.parts(df) for r in reports}
    row = df.agg(*[F.struct(*aggs).alias(name) for name, (aggs, _) in parts.items()])
    row = df.sparkSession.createDataFrame(row.collect(), row.schema).coalesce(1)
    return {name: shape(row.select(f"{name}.*")) for name, (_, shape) in parts.items()}


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, FLOATING)


@one_row
def dataset_overview(df: DataFrame) -> tuple[list[Column], Callable]:
    """Rows, columns and column names of a table."""
    return [F.count(F.lit(1)).alias("total_rows")], lambda r: r.select(
        "total_rows",
        F.lit(len(df.columns)).cast("int").alias("total_columns"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
    )


def schema_report(df: DataFrame) -> DataFrame:
    """Position, name, type and nullability of every column."""
    rows = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(bool(f.nullable)).alias("nullable"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return df.limit(0).groupBy().agg(F.count(F.lit(1)).alias("_n")).select(F.inline(F.array(*rows)))


def _plain_text(d: Column) -> Column:
    """A double as plain decimal text with at least one fractional digit, e.g. '0.49'."""
    s = d.cast("string")
    dec = F.regexp_replace(
        F.regexp_replace(d.try_cast(T.DecimalType(38, 18)).cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    large = F.concat(d.try_cast(T.DecimalType(38, 0)).cast("string"), F.lit(".0"))
    return F.when(d.isNull(), F.lit(None)).when(s.contains("E"), F.coalesce(dec, large, s)).otherwise(s)


@one_row
def describe_columns(df: DataFrame) -> tuple[list[Column], Callable]:
    """count, mean, stddev, min and max of every column.

    Text columns take mean and stddev over values that read wholly as decimal
    numbers and compare min and max by code point; floating columns ignore
    NULL and NaN for everything but the count.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        col = F.col(c)
        dt = df.schema[c].dataType
        aggs.append(F.count(col).alias(f"count__{i}"))
        if isinstance(dt, T.StringType):
            num = F.when(col.rlike(PLAIN_DECIMAL), col.try_cast("double"))
            aggs += [
                F.avg(num).alias(f"mean__{i}"),
                F.stddev_samp(num).alias(f"stddev__{i}"),
                F.min(col).alias(f"min__{i}"),
                F.max(col).alias(f"max__{i}"),
            ]
        elif isinstance(dt, NUMERIC):
            num = usable_price(col.cast("double")) if isinstance(dt, FLOATING) else col.cast("double")
            aggs += [
                F.avg(num).alias(f"mean__{i}"),
                F.stddev_samp(num).alias(f"stddev__{i}"),
                _plain_text(F.min(num)).alias(f"min__{i}"),
                _plain_text(F.max(num)).alias(f"max__{i}"),
            ]
        else:
            aggs += [
                F.lit(None).cast("double").alias(f"mean__{i}"),
                F.lit(None).cast("double").alias(f"stddev__{i}"),
                F.min(col).cast("string").alias(f"min__{i}"),
                F.max(col).cast("string").alias(f"max__{i}"),
            ]
    fields = {"count": "long", "mean": "double", "stddev": "double", "min": "string", "max": "string"}
    return aggs, lambda r: _long_table(r, df.columns, fields)


QUARTILES = (0.25, 0.5, 0.75)


def _moments(v: Column) -> list[Column]:
    return [
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ]


def _with_quartiles(row: DataFrame, q1: Column, median: Column, q3: Column) -> DataFrame:
    return row.select("count", "mean", "stddev", "min", q1.alias("q1"), median.alias("median"), q3.alias("q3"), "max")


def _exact_stats(df: DataFrame, column: str) -> DataFrame:
    qs = exact_quantiles(df, column, QUARTILES).select(F.struct("q0", "q1", "q2")).scalar()
    row = df.agg(*_moments(usable_price(F.col(column).cast("double")))).select("*", qs.alias("_q"))
    return _with_quartiles(row, *[F.col(f"_q.q{i}") for i in range(3)])


@one_row
def price_stats_approx(ev: DataFrame, column: str = "price") -> tuple[list[Column], Callable]:
    """Price statistics with sketch quartiles (rank error at most n / 10,000)."""
    v = usable_price(F.col(column).cast("double"))
    aggs = [*_moments(v), F.percentile_approx(v, list(QUARTILES), 10000).alias("_q")]
    return aggs, lambda r: _with_quartiles(r, *[F.col("_q")[i] for i in range(3)])


def price_stats_exact(ev: DataFrame, column: str = "price") -> DataFrame:
    """Price statistics with exact linear-interpolated quartiles."""
    return _exact_stats(ev, column)


def describe_numeric(df: DataFrame) -> DataFrame:
    """Statistics with exact interpolated quartiles for every numeric column."""
    parts = []
    for c in df.columns:
        if isinstance(df.schema[c].dataType, NUMERIC):
            r = _exact_stats(df, c)
            parts.append(r.select(F.lit(c).alias("column_name"), "*"))
    if not parts:
        raise ValueError("no numeric column to describe")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SUMMARY_STATS = ("count", "mean", "stddev", "min", "25%", "50%", "75%", "max")


@one_row
def column_summary(df: DataFrame, column: str = "price") -> tuple[list[Column], Callable]:
    """One row per statistic (count, mean, stddev, min, 25%, 50%, 75%, max), as doubles."""
    aggs, shape = price_stats_approx.parts(df, column)
    names = dict(zip(SUMMARY_STATS, ("count", "mean", "stddev", "min", "q1", "median", "q3", "max")))
    rows = [F.struct(F.lit(s).alias("summary"), F.col(c).cast("double").alias("value")) for s, c in names.items()]
    return aggs, lambda r: shape(r).select(F.inline(F.array(*rows)))


def _missing(df: DataFrame, c: str) -> Column:
    return is_missing(c, df.schema[c].dataType)


@one_row
def null_counts(df: DataFrame) -> tuple[list[Column], Callable]:
    """NULL cells per column, and NaN cells in floating columns."""
    aggs = [F.count_if(_missing(df, c)).alias(f"null_count__{i}") for i, c in enumerate(df.columns)]
    return aggs, lambda r: _long_table(r, df.columns, {"null_count": "long"})


@one_row
def null_percentages(df: DataFrame) -> tuple[list[Column], Callable]:
    """Missing cells per column as a percentage of all rows, 2 decimals."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    rates = [safe_rate(f"_m{i}", "_rows").alias(f"null_pct__{i}") for i in range(len(df.columns))]
    return aggs, lambda r: _long_table(r.select(*rates), df.columns, {"null_pct": "double"})


@one_row
def empty_string_counts(df: DataFrame) -> tuple[list[Column], Callable]:
    """NULL or exactly empty cells per text column, without trimming."""
    cols = [c for c in df.columns if isinstance(df.schema[c].dataType, T.StringType)]
    aggs = [
        F.count_if(is_missing(c, T.StringType(), blank=True)).alias(f"empty_or_null__{i}")
        for i, c in enumerate(cols)
    ]
    return aggs, lambda r: _long_table(r, cols, {"empty_or_null": "long"})


@one_row
def column_completeness(df: DataFrame) -> tuple[list[Column], Callable]:
    """Non-NULL share of every column; NaN and '' count as present."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.col(c)).alias(f"_p{i}") for i, c in enumerate(df.columns)]
    rates = [safe_rate(f"_p{i}", "_rows").alias(f"completeness_pct__{i}") for i in range(len(df.columns))]
    return aggs, lambda r: _long_table(r.select(*rates), df.columns, {"completeness_pct": "double"})


@one_row
def quality_score(df: DataFrame) -> tuple[list[Column], Callable]:
    """Share of all cells that are neither NULL nor NaN."""
    n_cols = len(df.columns)
    missing = sum((F.count_if(_missing(df, c)) for c in df.columns), F.lit(0))
    total = (F.col("_rows") * F.lit(n_cols)).cast("long")
    return [F.count(F.lit(1)).alias("_rows"), missing.alias("null_cells")], lambda r: r.select(
        total.alias("total_cells"),
        F.col("null_cells").cast("long").alias("null_cells"),
        safe_rate(total - F.col("null_cells"), total).alias("completeness_score"),
    )


def _distinct_table(columns, exact: bool, name: str, lg_k: int, floating=()) -> tuple[list[Column], Callable]:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        col = F.col(c)
        if exact:
            aggs.append(F.count_distinct(col).alias(f"_d{i}"))
        else:
            # DataSketches HLL counts exactly while few values are seen and
            # estimates within about 1% (lg_k = 14) beyond that. They skip empty
            # text, so each value is counted with a character before it. Adding 0 makes -0 the same text as 0.
            col = col + F.lit(0.0) if c in floating else col
            aggs.append(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), col.cast("string")), lg_k)), F.lit(0)).alias(f"_d{i}"))
    out = []
    for i in range(len(columns)):
        out.append(F.col(f"_d{i}").cast("long").alias(f"distinct_count__{i}"))
        out.append(safe_rate(f"_d{i}", "_rows").alias(f"{name}__{i}"))
    return aggs, lambda r: _long_table(r.select(*out), columns, {"distinct_count": "long", name: "double"})


@one_row
def cardinality(df: DataFrame, approx: bool = False, lg_k: int = 14) -> tuple[list[Column], Callable]:
    """Distinct non-NULL values per column and their share of all rows.

    The exact mode counts every column in one aggregate; the approximate mode
    merges fixed-size sketches and suits wide or very large tables.
    """
    floating = [f.name for f in df.schema if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return _distinct_table(df.columns, not approx, "distinct_pct", lg_k, floating)


def cardinality_approx(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct values per column from mergeable sketches."""
    return cardinality(df, approx=True, lg_k=lg_k)


@one_row
def key_uniqueness(ev: DataFrame, keys=("user_session", "user_id")) -> tuple[list[Column], Callable]:
    """Distinct key values as a share of all rows."""
    return _distinct_table(list(keys), True, "uniqueness_pct", 14)


def _distribution(ev: DataFrame, column: str) -> DataFrame:
    g = with_total(ev.groupBy(column).agg(F.count(F.lit(1)).alias("count")), ev)
    return sort_report(g.select(column, "count", safe_rate("count", "_total").alias("percentage")), "count", tie_keys=column)


def event_type_distribution(ev: DataFrame) -> DataFrame:
    """Frequency and share of each event type, NULL included."""
    return _distribution(ev, "event_type")


def brand_distribution(ev: DataFrame) -> DataFrame:
    """Frequency and share of each brand, NULL included."""
    return _distribution(ev, "brand")


def top_category_distribution(ev: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent top-level categories; blank categories excluded."""
    g = (
        filter_has_category(ev)
        .groupBy(top_category("category_code").alias("top_category"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return top_k(g, "count", k, tie_keys="top_category")


def price_histogram(ev: DataFrame) -> DataFrame:
    """Rows per price band by lower bound, 'unknown' last; empty bands omitted."""
    g = ev.groupBy(price_band("price").alias("price_range"), price_band_order("price").alias("_band")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return g.orderBy("_band").select("price_range", "count")


def duplicate_events(df: DataFrame) -> DataFrame:
    """Rows that occur more than once, with their number of copies."""
    cols = df.columns
    return (
        equal_rows_together(df)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .orderBy(F.col("copies").desc(), *[F.col(c).asc_nulls_last() for c in cols])
    )


def profile_dataset(ev: DataFrame, seed: int = 42) -> dict[str, DataFrame]:
    """The whole profile in one call.

    Statistics of whole columns take one pass and exact distinct counts another, both at call time; the other reports
    read only the columns that they group by.
    """
    columns = in_one_pass(
        ev, dataset_overview, describe_columns, column_summary, null_counts, null_percentages, empty_string_counts,
        price_stats_approx, column_completeness, quality_score,
    )
    columns["price_summary"] = columns.pop("column_summary")
    return columns | in_one_pass(ev, cardinality, key_uniqueness) | {
        "schema_report": schema_report(ev),
        "event_type_distribution": event_type_distribution(ev),
        "brand_distribution": brand_distribution(ev),
        "top_category_distribution": top_category_distribution(ev),
        "price_histogram": price_histogram(ev),
        "type_brand_counts": type_brand_counts(ev),
        "funnel_stages": funnel_stages(ev),
        "conversion_rates": conversion_rates(ev),
        "head_rows": head_rows(ev, 5),
        "sample_rows": sample_rows(ev, 0.01, 5, seed),
    }


def flatten_profile(profile: dict[str, DataFrame]) -> DataFrame:
    """All reports of a profile as one long table: report, position (rising in the report's order) and the row as JSON."""
    parts = []
    for name, df in profile.items():
        parts.append(
            df.select(
                F.lit(name).alias("report"),
                F.monotonically_increasing_id().alias("position"),
                F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("report", "position", "row")


__all__ = [
    "brand_distribution",
    "cardinality",
    "cardinality_approx",
    "column_completeness",
    "column_summary",
    "dataset_overview",
    "describe_columns",
    "describe_numeric",
    "duplicate_events",
    "empty_string_counts",
    "event_type_distribution",
    "flatten_profile",
    "key_uniqueness",
    "null_counts",
    "null_percentages",
    "price_histogram",
    "price_stats_approx",
    "price_stats_exact",
    "profile_dataset",
    "quality_score",
    "schema_report",
    "top_category_distribution",
]


# DuckDB statements stating what the profile queries return, over a view named shop_events.
_COLS = ("event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price", "user_id", "user_session")
_RATE = "CASE WHEN {d} = 0 THEN NULL ELSE ((20000 * {n} + {d}) // (2 * {d})) / 100.0 END"


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c == "price" else f"{c} IS NULL"


def _long_sql(select_per_column: str, columns=_COLS) -> str:
    parts = [select_per_column.format(c=c, i=i, m=_missing_sql(c)) for i, c in enumerate(columns)]
    return "\nUNION ALL ".join(parts) + "\nORDER BY pos"


NULL_COUNTS_SQL = "SELECT column_name, null_count FROM (" + _long_sql(
    "SELECT {i} AS pos, '{c}' AS column_name, count(*) FILTER (WHERE {m}) AS null_count FROM shop_events"
) + ")"

NULL_PERCENTAGES_SQL = "SELECT column_name, null_pct FROM (" + _long_sql(
    "SELECT {i} AS pos, '{c}' AS column_name, "
    + _RATE.format(n="count(*) FILTER (WHERE {m})", d="count(*)")
    + " AS null_pct FROM shop_events"
) + ")"

EMPTY_STRING_COUNTS_SQL = "SELECT column_name, empty_or_null FROM (" + _long_sql(
    "SELECT {i} AS pos, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS empty_or_null"
    " FROM shop_events",
    [c for c in _COLS if c != "price"],
) + ")"

COLUMN_COMPLETENESS_SQL = "SELECT column_name, completeness_pct FROM (" + _long_sql(
    "SELECT {i} AS pos, '{c}' AS column_name, " + _RATE.format(n="count({c})", d="count(*)")
    + " AS completeness_pct FROM shop_events"
) + ")"

CARDINALITY_SQL = "SELECT column_name, distinct_count, distinct_pct FROM (" + _long_sql(
    "SELECT {i} AS pos, '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count, "
    + _RATE.format(n="count(DISTINCT {c})", d="count(*)")
    + " AS distinct_pct FROM shop_events"
) + ")"

KEY_UNIQUENESS_SQL = "SELECT column_name, distinct_count, uniqueness_pct FROM (" + _long_sql(
    "SELECT {i} AS pos, '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count, "
    + _RATE.format(n="count(DISTINCT {c})", d="count(*)")
    + " AS uniqueness_pct FROM shop_events",
    ["user_session", "user_id"],
) + ")"

QUALITY_SCORE_SQL = (
    "WITH g AS (SELECT 9 * count(*) AS total_cells, "
    + " + ".join(f"count(*) FILTER (WHERE {_missing_sql(c)})" for c in _COLS)
    + " AS null_cells FROM shop_events) SELECT total_cells, null_cells, "
    + _RATE.format(n="(total_cells - null_cells)", d="total_cells")
    + " AS completeness_score FROM g"
)

_DIST_SQL = """
WITH g AS (SELECT {c}, count(*) AS count FROM shop_events GROUP BY {c}), t AS (SELECT sum(count) AS total FROM g)
SELECT {c}, count, """ + _RATE.format(n="count", d="total") + """ AS percentage
FROM g, t ORDER BY count DESC, {c} ASC NULLS LAST
"""
EVENT_TYPE_DISTRIBUTION_SQL = _DIST_SQL.format(c="event_type")
BRAND_DISTRIBUTION_SQL = _DIST_SQL.format(c="brand")

TOP_CATEGORY_DISTRIBUTION_SQL = """
SELECT split_part(category_code, '.', 1) AS top_category, count(*) AS count
FROM shop_events WHERE category_code IS NOT NULL AND category_code <> ''
GROUP BY 1 ORDER BY count DESC, top_category ASC LIMIT 10
"""

PRICE_HISTOGRAM_SQL = """
SELECT price_range, count FROM (
  SELECT CASE WHEN price IS NULL OR isnan(price) THEN 'unknown' WHEN price < 50 THEN '0-50'
              WHEN price < 100 THEN '50-100' WHEN price < 200 THEN '100-200' WHEN price < 500 THEN '200-500'
              WHEN price < 1000 THEN '500-1000' ELSE '1000+' END AS price_range,
         CASE WHEN price IS NULL OR isnan(price) THEN 6 WHEN price < 50 THEN 0 WHEN price < 100 THEN 1
              WHEN price < 200 THEN 2 WHEN price < 500 THEN 3 WHEN price < 1000 THEN 4 ELSE 5 END AS o,
         count(*) AS count
  FROM shop_events GROUP BY 1, 2) ORDER BY o
"""

PRICE_STATS_EXACT_SQL = """
WITH v AS (SELECT price FROM shop_events WHERE price IS NOT NULL AND NOT isnan(price))
SELECT count(*) AS count, avg(price) AS mean, stddev_samp(price) AS stddev, min(price) AS min,
       quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3,
       max(price) AS max
FROM v
"""

DESCRIBE_NUMERIC_SQL = "SELECT 'price' AS column_name, * FROM (" + PRICE_STATS_EXACT_SQL + ")"

DATASET_OVERVIEW_SQL = (
    "SELECT count(*) AS total_rows, 9 AS total_columns, ["
    + ", ".join(f"'{c}'" for c in _COLS)
    + "] AS column_names FROM shop_events"
)

DUPLICATE_EVENTS_SQL = (
    "SELECT " + ", ".join(_COLS) + ", count(*) AS copies FROM shop_events GROUP BY ALL HAVING count(*) > 1"
)

EVENT_PREVIEW_TIMES_SQL = """
SELECT event_time FROM shop_events
WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [A-Za-z][A-Za-z0-9/_+-]*')
  AND strftime(try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = substr(event_time, 1, 19)
  AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S %Z') IS NOT NULL
ORDER BY try_strptime(event_time, '%Y-%m-%d %H:%M:%S %Z') LIMIT 5
"""

_DESCRIBE_TEXT = (
    "SELECT {i} AS pos, '{c}' AS column_name, count({c}) AS count,"
    " avg(CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({c} AS DOUBLE) END) AS mean,"
    " stddev_samp(CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({c} AS DOUBLE) END) AS stddev,"
    " min({c}) AS min, max({c}) AS max FROM shop_events"
)
_DESCRIBE_PRICE = (
    "SELECT {i} AS pos, 'price' AS column_name, count(price) AS count,"
    " avg(CASE WHEN NOT isnan(price) THEN price END) AS mean,"
    " stddev_samp(CASE WHEN NOT isnan(price) THEN price END) AS stddev,"
    " CAST(min(CASE WHEN NOT isnan(price) THEN price END) AS VARCHAR) AS min,"
    " CAST(max(CASE WHEN NOT isnan(price) THEN price END) AS VARCHAR) AS max FROM shop_events"
)
DESCRIBE_COLUMNS_SQL = (
    "SELECT column_name, count, mean, stddev, min, max FROM ("
    + "\nUNION ALL ".join(
        (_DESCRIBE_PRICE if c == "price" else _DESCRIBE_TEXT).format(c=c, i=i) for i, c in enumerate(_COLS)
    )
    + ") ORDER BY pos"
)
