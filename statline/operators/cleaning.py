"""Row filters and column shaping for raw feeds.

Each operator takes a DataFrame and returns one. Filters compose into a single ``Filter``
node and all renames and casts into a single ``Project``, so a whole cleaning pass is one
narrow, codegen-friendly stage that reads the input once.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from ..functions.parsing import is_nan_text, lenient, strict
from ..spec import DatasetSpec, Field, header_key


def raw_col(name: str) -> Column:
    """Column by exact name; raw names hold spaces, hyphens and parentheses."""
    return F.col(f"`{name.replace('`', '``')}`")


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip outer white space from column names; values are untouched.

    Two names that become equal are an error naming both.
    """
    trimmed = [c.strip() for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, trimmed):
        if new.lower() in seen:
            raise ValueError(f"columns {seen[new.lower()]!r} and {raw!r} collide after trimming")
        seen[new.lower()] = raw
    if trimmed == df.columns:
        return df
    return df.toDF(*trimmed)


def complete_condition(df: DataFrame, nan_columns: Iterable[str] = ()) -> Column:
    """True for rows with a value in every column and no NaN in the given columns."""
    conditions = [raw_col(c).isNotNull() for c in df.columns]
    fields = {f.name: f for f in df.schema.fields}
    for c in nan_columns:
        if isinstance(fields[c].dataType, StringType):
            conditions.append(~is_nan_text(raw_col(c)))
        elif isinstance(fields[c].dataType, (DoubleType, FloatType)):
            conditions.append(~F.isnan(raw_col(c)))
    return _all(conditions)


def drop_incomplete(df: DataFrame, nan_columns: Iterable[str] = ()) -> DataFrame:
    """Remove rows with a NULL in any column, or a NaN (text or float) in ``nan_columns``."""
    return df.where(complete_condition(df, nan_columns))


def null_sentinels(df: DataFrame, columns: Iterable[str], tokens: Sequence[str] = ("--",)) -> DataFrame:
    """Turn cells exactly equal to a token into NULL in the given string columns.

    Non-string columns cannot hold the token and are left alone, so a file without any
    token (read with inference as numbers) still works under ANSI mode.
    """
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    targets = [c for c in columns if c in string_cols]
    if not targets:
        return df
    out = []
    for c in df.columns:
        if c in targets:
            out.append(F.when(raw_col(c).isin(list(tokens)), F.lit(None).cast("string")).otherwise(raw_col(c)).alias(c))
        else:
            out.append(raw_col(c))
    return df.select(*out)


def exclude_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Remove rows whose ``column`` equals one of ``values`` exactly; NULL is removed too."""
    return df.where(raw_col(column).isNotNull() & ~raw_col(column).isin(list(values)))


def drop_if_present(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the listed columns that exist under exactly that name (case counts)."""
    present = [n for n in names if n in df.columns]
    if not present:
        return df
    keep = [c for c in df.columns if c not in present]
    return df.select(*[raw_col(c) for c in keep])


def move_first(df: DataFrame, *columns: str) -> DataFrame:
    """Move the given columns to the front, keeping the others in order."""
    rest = [c for c in df.columns if c not in columns]
    return df.select(*[raw_col(c) for c in list(columns) + rest])


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """An ordered subset of columns; every row stays."""
    return df.select(*[raw_col(c) for c in columns])


def resolve_columns(columns: Sequence[str], spec: DatasetSpec) -> dict[str, str]:
    """Map each spec field name to the raw column carrying it (matched by header key).

    Raises when a required field is missing or two raw columns claim one field.
    """
    by_source = spec.by_source()
    found: dict[str, str] = {}
    for raw in columns:
        f = by_source.get(header_key(raw))
        if f is None:
            continue
        if f.name in found:
            raise ValueError(
                f"{spec.name}: columns {found[f.name]!r} and {raw!r} both map to {f.name!r}"
            )
        found[f.name] = raw
    missing = [f.name for f in spec.required if f.name not in found]
    if missing:
        raise ValueError(f"{spec.name}: required columns missing: {', '.join(missing)}")
    return found


def conform_columns(df: DataFrame, spec: DatasetSpec, strict_mode: bool = False) -> list[Column]:
    """Select list that renames and casts every spec column in one projection.

    Fields that stay in place keep their raw position (taking the published name's case);
    extra columns pass through unchanged; moved fields follow at the end in spec order.
    An extra column whose name equals a published name is overwritten in place.
    """
    found = resolve_columns(df.columns, spec)
    raw_to_field = {raw: spec.field(name) for name, raw in found.items()}
    types = dict(df.dtypes)
    published = {f.name for f in spec.fields if f.name in found}

    def typed(f: Field, raw: str) -> Column:
        if strict_mode:
            return strict(raw_col(raw), f.kind, f.name, types[raw]).alias(f.name)
        return lenient(raw_col(raw), f.kind, types[raw]).alias(f.name)

    head: list[Column] = []
    tail: list[Column] = []
    for raw in df.columns:
        f = raw_to_field.get(raw)
        if f is None:
            if raw in published:
                continue  # a stale copy of a published column; the typed one replaces it
            head.append(raw_col(raw))
        elif not f.moved:
            head.append(typed(f, raw))
    for f in spec.fields:
        if f.moved and f.name in found:
            tail.append(typed(f, found[f.name]))
    return head + tail


def conform(df: DataFrame, spec: DatasetSpec, strict_mode: bool = False) -> DataFrame:
    """Rename and cast raw columns to their published names and types (no row removed)."""
    return df.select(*conform_columns(df, spec, strict_mode))


def conform_master(df: DataFrame, spec: DatasetSpec, strict_mode: bool = False) -> DataFrame:
    """Only the published master columns (no id), typed, in master order."""
    found = resolve_columns(df.columns, spec)
    types = dict(df.dtypes)
    cols = []
    for f in spec.required:
        raw = found[f.name]
        expr = strict(raw_col(raw), f.kind, f.name, types[raw]) if strict_mode else lenient(raw_col(raw), f.kind, types[raw])
        cols.append(expr.alias(f.name))
    return df.select(*cols)


def raw_keep_condition(df: DataFrame, spec: DatasetSpec) -> Column:
    """True for raw rows the cleaning keeps: complete, no NaN rate, name not excluded."""
    found = resolve_columns(df.columns, spec)
    rate_cols = [found[f.name] for f in spec.rate_fields if f.name in found]
    cond = complete_condition(df, rate_cols)
    by_source = spec.by_source()
    for source, values in spec.exclusions.items():
        raw = found[by_source[source].name]
        cond = cond & raw_col(raw).isNotNull() & ~raw_col(raw).isin(list(values))
    return cond


def clean_rows(
    raw: DataFrame, spec: DatasetSpec, strict_mode: bool = False, keep_raw: Sequence[str] = ()
) -> DataFrame:
    """Cleaned, typed rows of a raw feed, without ids.

    Order: trim headers, drop incomplete rows (NULL anywhere, NaN text in a rate column),
    turn sentinel tokens into NULL, remove excluded names, drop stale columns, then rename
    and cast in one projection. Filters run before any cast, so they push into the scan.
    ``keep_raw`` names published fields whose raw text is also kept, as ``raw_<name>``.
    """
    df = trim_headers(raw)
    found = resolve_columns(df.columns, spec)
    df = df.where(raw_keep_condition(df, spec))
    for f in spec.sentinel_fields:
        if f.name in found:
            df = null_sentinels(df, [found[f.name]], f.sentinels)
    df = drop_if_present(df, [c for c in spec.stale_columns if c not in found.values()])
    extra = [raw_col(found[n]).alias(f"raw_{n}") for n in keep_raw]
    return df.select(*conform_columns(df, spec, strict_mode), *extra)


def id_order(columns: Sequence[str], spec: DatasetSpec) -> list[str]:
    """Full sort key for numbering cleaned rows.

    The first published field (the name), then the other published fields in master order,
    then every remaining column in table order.
    """
    master = [f.name for f in spec.required if f.name in columns]
    rest = [c for c in columns if c not in master and c != spec.id_column]
    return master + rest
