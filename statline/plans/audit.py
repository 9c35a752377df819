"""Audits of raw feeds and cleaning: nothing is lost silently.

Quarantine tables, stage counts, per-column profiles, header checks, delivery summaries and
duplicate reports. Each is one pass of built-in expressions and aggregations over the raw
table; per-row reasons and per-column flags are computed with the same expressions the
cleaning uses, so the audit and the cleaning cannot disagree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..baseball import HITTING, PITCHING, RAW_TABLES
from ..functions.parsing import fails_cast, parse_strict_int_text
from ..operators.cleaning import (
    raw_col,
    complete_condition,
    raw_keep_condition,
    resolve_columns,
    trim_headers,
)
from ..operators.whole_rows import row_hashes
from ..session import read_table
from ..spec import DatasetSpec, header_key

FEEDS = (("hitting", HITTING), ("pitching", PITCHING))


def _column_kinds(df: DataFrame, spec: DatasetSpec) -> dict[str, str]:
    """Raw column -> published type for spec columns ("string" for names and extras)."""
    found = resolve_columns(df.columns, spec)
    kinds = {raw: "string" for raw in df.columns}
    for name, raw in found.items():
        kinds[raw] = spec.field(name).kind
    return kinds


def _rate_columns(df: DataFrame, spec: DatasetSpec) -> list[str]:
    found = resolve_columns(df.columns, spec)
    return [found[f.name] for f in spec.rate_fields if f.name in found]


def _bad_value_flags(df: DataFrame, spec: DatasetSpec, skip_sentinels: bool) -> list[tuple[str, Column]]:
    """(raw column, flag) where a present value fails its lenient cast.

    Sentinel tokens in the sentinel column are not failures when ``skip_sentinels``.
    """
    found = resolve_columns(df.columns, spec)
    kinds = _column_kinds(df, spec)
    types = dict(df.dtypes)
    sentinel_of = {found[f.name]: f.sentinels for f in spec.sentinel_fields if f.name in found}
    flags = []
    for raw in df.columns:
        if kinds[raw] == "string":
            continue
        flag = fails_cast(raw_col(raw), kinds[raw], types[raw])
        if skip_sentinels and raw in sentinel_of:
            flag = flag & ~raw_col(raw).isin(list(sentinel_of[raw]))
        flags.append((raw, flag))
    return flags


def _excluded_condition(df: DataFrame, spec: DatasetSpec) -> Column:
    found = resolve_columns(df.columns, spec)
    by_source = spec.by_source()
    cond = F.lit(False)
    for source, values in spec.exclusions.items():
        raw = found[by_source[source].name]
        cond = cond | raw_col(raw).isNull() | raw_col(raw).isin(list(values))
    return cond


def quarantine(raw: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Every raw row the cleaning drops or damages, with the first reason and bad columns.

    Each per-column check is computed once, as a boolean column, and the reason and the
    list of bad columns are built from those flags.
    """
    df = trim_headers(raw)
    flags = _bad_value_flags(df, spec, skip_sentinels=True)
    flagged = df.select(
        *[raw_col(c) for c in df.columns],
        complete_condition(df, _rate_columns(df, spec)).alias("__complete"),
        _excluded_condition(df, spec).alias("__excluded"),
        *[flag.alias(f"__bad{i}") for i, (_, flag) in enumerate(flags)],
    )
    bad = [F.col(f"__bad{i}") for i in range(len(flags))]
    any_bad = reduce(lambda a, b: a | b, bad, F.lit(False))
    bad_columns = F.filter(
        F.array(*[F.when(b, F.lit(name)) for b, (name, _) in zip(bad, flags)]), lambda x: x.isNotNull()
    ) if flags else F.array().cast("array<string>")
    reason = (
        F.when(~F.col("__complete"), "incomplete")
        .when(F.col("__excluded"), "excluded_name")
        .when(any_bad, "bad_value")
    )
    damaged = flagged.where(~F.col("__complete") | F.col("__excluded") | any_bad)
    return damaged.select(reason.alias("reason"), bad_columns.alias("bad_columns"), *[raw_col(c) for c in df.columns])


def dropped_rows(raw: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Raw rows the cleaning removes, with the reason ('incomplete' or 'excluded_name')."""
    df = trim_headers(raw)
    complete = complete_condition(df, _rate_columns(df, spec))
    excluded = _excluded_condition(df, spec)
    reason = F.when(~complete, "incomplete").otherwise("excluded_name")
    return df.where(~complete | excluded).select(reason.alias("reason"), *[raw_col(c) for c in df.columns])


def stage_counts(raw: DataFrame, spec: DatasetSpec, feed: str) -> DataFrame:
    """Rows through each cleaning stage of one feed, in one aggregation pass."""
    df = trim_headers(raw)
    found = resolve_columns(df.columns, spec)
    complete = complete_condition(df, _rate_columns(df, spec))
    kept = complete & ~_excluded_condition(df, spec)
    sentinel = reduce(
        lambda a, b: a | b,
        [raw_col(found[f.name]).isin(list(f.sentinels)) for f in spec.sentinel_fields if f.name in found],
        F.lit(False),
    )
    flags = [flag for _, flag in _bad_value_flags(df, spec, skip_sentinels=True)]
    bad = reduce(lambda a, b: a | b, flags, F.lit(False))
    name = raw_col(found["Player_name"])
    return df.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(complete, 1)).alias("complete_rows"),
        F.count(F.when(kept, 1)).alias("kept_rows"),
        F.count(F.when(kept & sentinel, 1)).alias("sentinel_nulls"),
        F.count(F.when(kept & bad, 1)).alias("bad_value_rows"),
        F.countDistinct(F.when(kept, name)).alias("distinct_names"),
    ).select(F.lit(feed).alias("feed"), "*")


def column_profile(raw: DataFrame, spec: DatasetSpec, feed: str) -> DataFrame:
    """Missing and malformed values per raw column of one feed, in one aggregation pass."""
    df = trim_headers(raw)
    kinds = _column_kinds(df, spec)
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        col = raw_col(c).cast("string")
        is_dash = col == F.lit("--")
        is_nan = F.lower(col) == F.lit("nan")
        padded = col.isNotNull() & (F.length(col) != F.length(F.regexp_replace(col, r"^\s+|\s+$", "")))
        bad = F.lit(False) if kinds[c] == "string" else (
            fails_cast(raw_col(c), kinds[c], types[c]) & ~is_dash & ~is_nan
        )
        aggs += [
            F.count(F.when(raw_col(c).isNull(), 1)).alias(f"n{i}"),
            F.count(F.when(is_dash, 1)).alias(f"d{i}"),
            F.count(F.when(is_nan, 1)).alias(f"a{i}"),
            F.count(F.when(padded, 1)).alias(f"p{i}"),
            F.count(F.when(bad, 1)).alias(f"b{i}"),
        ]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"),
            F.col(f"d{i}").alias("dash_count"), F.col(f"a{i}").alias("nan_count"),
            F.col(f"p{i}").alias("padded_count"), F.col(f"b{i}").alias("bad_count"),
        )
        for i, c in enumerate(df.columns)
    ]))
    return wide.select(F.lit(feed).alias("feed"), "rows", stacked.alias("s")).select(
        "feed", "s.column_name", "rows", "s.null_count", "s.dash_count", "s.nan_count",
        "s.padded_count", "s.bad_count",
    )


# Header roles ---------------------------------------------------------------------------------

HEADER_SCHEMA = "feed string, ordinal int, raw_name string, output_name string, role string"


def header_roles(columns: list[str], spec: DatasetSpec, feed: str) -> list[tuple]:
    """One row per raw column: its published name and role; plus rows for missing columns.

    Names match after removing outer white space, ignoring case (and punctuation, so
    delivered headers such as ``At-bat`` match ``at_bat``).
    """
    by_source = {f.source: f for f in spec.required}
    keys = [header_key(c.strip()) for c in columns]
    counts: dict[str, int] = {}
    for c in columns:
        counts[c.strip().lower()] = counts.get(c.strip().lower(), 0) + 1
    rows = []
    seen = set()
    for i, (raw, key) in enumerate(zip(columns, keys), start=1):
        f = by_source.get(key)
        if counts[raw.strip().lower()] > 1:
            rows.append((feed, i, raw, f.name if f else raw.strip(), "collision"))
        elif f is None:
            rows.append((feed, i, raw, raw.strip(), "extra"))
        else:
            rows.append((feed, i, raw, f.name, "moved" if f.moved else "keep"))
        if f is not None:
            seen.add(f.source)
    for f in spec.required:
        if f.source not in seen:
            rows.append((feed, None, None, f.name, "missing"))
    return rows


def check_headers(spark: SparkSession, feeds: dict[str, DataFrame], stop_on_error: bool = False) -> DataFrame:
    """Header roles of every feed; with ``stop_on_error`` a missing or colliding column raises."""
    rows = []
    for feed, df in feeds.items():
        rows += header_roles(df.columns, {"hitting": HITTING, "pitching": PITCHING}[feed], feed)
    if stop_on_error:
        bad = [r for r in rows if r[4] in ("missing", "collision")]
        if bad:
            raise ValueError("header check failed: " + "; ".join(f"{r[0]} {r[4]} {r[3]}" for r in bad))
    return spark.createDataFrame(rows, HEADER_SCHEMA)


# Deliveries and repeats -----------------------------------------------------------------------


def delivery_summary(raw: DataFrame, spec: DatasetSpec, feed: str) -> DataFrame:
    """One row per delivered file: rows, rows kept by cleaning, arrival span, seasons."""
    df = trim_headers(raw)
    found = resolve_columns(df.columns, spec)
    year = raw_col(found["Year"]) if "Year" in found else F.lit(None).cast("string")
    keep = raw_keep_condition(df, spec)
    agg = df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(keep, 1)).alias("kept_rows"),
        F.min("ingested_at").alias("first_arrival"),
        F.max("ingested_at").alias("last_arrival"),
        F.countDistinct(F.trim(year)).alias("seasons"),
    )
    return agg.select(
        F.lit(feed).alias("feed"), "source_file", "rows", "kept_rows", "first_arrival",
        "last_arrival", "seasons", F.col("source_file").contains("/corrections/").alias("is_correction"),
    )


def repeated_rows(raw: DataFrame, feed: str) -> DataFrame:
    """Per delivered file: groups of identical raw rows and the extra copies they hold.

    Identical rows carry the same source_file, so grouping by file and by hashes of all
    columns (map-side combined) counts both figures without holding or moving whole rows.
    """
    line = [value.alias(f"line_{i}") for i, value in enumerate(row_hashes([raw_col(c) for c in raw.columns]))]
    copies = raw.select("source_file", *line).groupBy("source_file", "line_0", "line_1").agg(F.count(F.lit(1)).alias("n"))
    repeated = copies.where(F.col("n") > 1)
    return repeated.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("repeated_groups"),
        F.sum(F.col("n") - 1).cast("bigint").alias("extra_copies"),
    ).select(F.lit(feed).alias("feed"), "source_file", "repeated_groups", "extra_copies")


def late_rows(raw: DataFrame, spec: DatasetSpec, feed: str) -> DataFrame:
    """Per season: rows arriving on or after 1 January (UTC) of the following year."""
    df = trim_headers(raw)
    found = resolve_columns(df.columns, spec)
    season = parse_strict_int_text(raw_col(found["Year"]))
    with_season = df.select(season.alias("season"), "source_file", "ingested_at").where(F.col("season").isNotNull())
    cutoff = F.when(F.col("season").between(0, 9998), F.unix_seconds(F.make_timestamp(F.col("season") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))))
    arrived = F.unix_seconds(F.col("ingested_at"))
    late = arrived >= cutoff
    agg = with_season.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.countDistinct(F.when(late, F.col("source_file"))).alias("late_files"),
        F.max(F.when(late, arrived - cutoff)).alias("max_delay_seconds"),
    )
    return agg.select(
        F.lit(feed).alias("feed"), "season", "rows", "late_rows", "late_files",
        F.floor(F.col("max_delay_seconds") / 86400).cast("int").alias("max_delay_days"),
    )


# Jobs over a source folder ------------------------------------------------------------------


def _raw(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    return read_table(spark, source_dir, RAW_TABLES[feed])


def stage_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts through each cleaning stage of both feeds."""
    return reduce(DataFrame.unionByName, [stage_counts(_raw(spark, source_dir, f), s, f) for f, s in FEEDS])


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL, --, NaN, padded and malformed cells per raw column of both feeds."""
    return reduce(DataFrame.unionByName, [column_profile(_raw(spark, source_dir, f), s, f) for f, s in FEEDS])


def raw_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw headers of both feeds against the required columns (keep, moved, extra, missing, collision)."""
    feeds = {f: read_table(spark, source_dir, RAW_TABLES[f], parallel=False) for f, _ in FEEDS}
    return check_headers(spark, feeds)


def file_delivery_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered file: rows, rows kept by cleaning, arrival span, seasons, correction flag."""
    return reduce(DataFrame.unionByName, [delivery_summary(_raw(spark, source_dir, f), s, f) for f, s in FEEDS])


def duplicate_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of exactly repeated raw lines and their extra copies per delivered file."""
    return reduce(DataFrame.unionByName, [repeated_rows(_raw(spark, source_dir, f), f) for f, _ in FEEDS])


def late_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and season, rows and files that arrived after the season was over."""
    return reduce(DataFrame.unionByName, [late_rows(_raw(spark, source_dir, f), s, f) for f, s in FEEDS])

