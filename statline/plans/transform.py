"""The transform step: raw feeds to cleaned, master and query tables, and their files.

One feed is cleaned and numbered once. The numbered rows are written as the cleaned Parquet
dataset, and every other output of that feed (cleaned CSV, master and query tables) is a
projection of that dataset, so a raw line carries the same id everywhere and the raw feed
is read at most twice (the range sampler's pass and the numbering shuffle).
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..baseball import HITTING, PITCHING, RAW_TABLES, SPECS
from ..operators.cleaning import (
    clean_rows,
    conform_master,
    drop_incomplete,
    exclude_values,
    id_order,
    move_first,
    null_sentinels,
    project,
)
from ..operators.ids import with_sequential_id
from ..session import new_run_folder, read_table
from ..sources.files import write_csv, write_parquet
from ..spec import DatasetSpec
from .audit import quarantine as quarantined


def clean(raw: DataFrame, spec: DatasetSpec, strict_mode: bool = False, partitions: int | None = None) -> DataFrame:
    """Cleaned, typed and numbered table of a raw feed (id first)."""
    rows = clean_rows(raw, spec, strict_mode)
    numbered = with_sequential_id(rows, id_order(rows.columns, spec), spec.id_column, partitions, as_int=True)
    return move_first(numbered, spec.id_column)


def master_table(cleaned: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The fixed master table: id and the published columns in master order."""
    return project(cleaned, spec.master_columns)


def query_table(cleaned: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The nine-column reporting table."""
    return project(cleaned, spec.query_columns)


def tables(cleaned: DataFrame, spec: DatasetSpec) -> dict[str, DataFrame]:
    return {spec.master_table: master_table(cleaned, spec), spec.query_table: query_table(cleaned, spec)}


@dataclass(frozen=True)
class WrittenOutput:
    """One file output: how many rows it holds, or why it could not be written."""

    name: str
    format: str
    rows: int | None
    error: str | None = None


@dataclass(frozen=True)
class FeedOutputs:
    """Where one feed's outputs were written, and what became of each."""

    spec: DatasetSpec
    root: str
    written: tuple[WrittenOutput, ...]

    def path(self, dataset: str) -> str:
        return f"{self.root.rstrip('/')}/{dataset}"

    def checked(self) -> FeedOutputs:
        """These outputs; raises if any could not be written."""
        if failed := [f"{out.name}: {out.error}" for out in self.written if out.error]:
            raise RuntimeError("outputs not written: " + "; ".join(failed))
        return self


ALL_OUTPUTS = ("csv", "parquet", "master", "query")


def _write(rows: Callable[[], DataFrame], name: str, root: str, fmt: str = "parquet") -> WrittenOutput:
    """Write one output, counting its rows on the way; a failure is reported, not raised."""
    seen = Observation()
    try:
        counted = rows().observe(seen, F.count(F.lit(1)).alias("rows"))
        (write_csv if fmt == "csv" else write_parquet)(counted, f"{root.rstrip('/')}/{name}")
        return WrittenOutput(name, fmt, seen.get.get("rows", 0))
    except Exception as exc:  # the other outputs still get their turn
        return WrittenOutput(name, fmt, None, (str(exc) or type(exc).__name__).splitlines()[0])


def publish_feed(
    raw: DataFrame,
    spec: DatasetSpec,
    root: str,
    partitions: int | None = None,
    outputs: tuple[str, ...] = ALL_OUTPUTS,
    quarantine: bool = False,
) -> FeedOutputs:
    """Clean and number one feed, then write the chosen outputs under ``root``.

    The numbered rows are written once as the cleaned Parquet dataset; the CSV folder and the
    master and query datasets are projections of it, so the numbering runs once and a raw line
    carries the same id in every output. With ``quarantine`` the rows the cleaning drops or
    damages are written beside them, as ``<feed>_quarantine``, in the same run.

    Every output is tried, and the result says how each fared. If the cleaned dataset cannot be
    written, the others come from the numbered rows themselves.
    """
    spark = raw.sparkSession
    chosen = {
        "csv": (spec.cleaned_table, "csv", lambda rows: rows),
        "master": (spec.master_table, "parquet", lambda rows: master_table(rows, spec)),
        "query": (spec.query_table, "parquet", lambda rows: query_table(rows, spec)),
    }
    try:
        cleaned = clean(raw, spec, partitions=partitions)
    except Exception as exc:  # no output of this feed can be written
        names = [(spec.parquet_table, "parquet"), *[chosen[o][:2] for o in outputs if o in chosen]]
        error = (str(exc) or type(exc).__name__).splitlines()[0]
        return FeedOutputs(spec, root, tuple(WrittenOutput(name, fmt, None, error) for name, fmt in names))
    first = _write(lambda: cleaned, spec.parquet_table, root)
    published = cleaned if first.error else spark.read.parquet(f"{root.rstrip('/')}/{spec.parquet_table}")
    # The other outputs are independent projections of the written dataset; their jobs are
    # submitted together so small outputs do not leave the cluster idle between them.
    writes = [
        (lambda name=name, fmt=fmt, pick=pick: _write(lambda: pick(published), name, root, fmt))
        for name, fmt, pick in [chosen[o] for o in outputs if o in chosen]
    ]
    if quarantine:
        # Few rows from every input split: rebalance so they land in a handful of files.
        writes.append(lambda: _write(lambda: quarantined(raw, spec).hint("rebalance"), f"{spec.name}_quarantine", root))
    return FeedOutputs(spec, root, (first, *run_concurrently(writes)))


def run_concurrently(actions):
    """Run Spark actions from parallel threads (Spark schedules concurrent jobs); re-raise
    the first failure after all have finished."""
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
    return [f.result() for f in futures]


def transform(spark: SparkSession, raws: dict[str, DataFrame], root: str, partitions: int | None = None) -> DataFrame:
    """Run the transform for every feed in ``raws`` (feed name -> raw DataFrame).

    Writes all eight outputs under ``root`` and returns one row per written output:
    output, format ('csv' or 'parquet') and row_count.
    """
    published = run_concurrently([
        (lambda f=feed, r=raw: publish_feed(r, SPECS[f], root, partitions)) for feed, raw in raws.items()
    ])
    report = [(out.name, out.format, out.rows) for feed in published for out in feed.checked().written]
    order = {name: i for i, name in enumerate(
        ["hitting_cleaned", "pitching_cleaned", "hitting", "pitching",
         "master_hitting", "master_pitching", "query_hitting", "query_pitching"])}
    report.sort(key=lambda r: order.get(r[0], len(order)))
    return spark.createDataFrame(report, "output string, format string, row_count bigint")


# Jobs over a source folder of raw tables --------------------------------------------------


def _published(spark: SparkSession, source_dir: str, spec: DatasetSpec, outputs, dataset: str) -> DataFrame:
    """Publish the chosen outputs of one feed into a fresh run folder; read one back."""
    root = new_run_folder(spark, spec.name)
    out = publish_feed(read_table(spark, source_dir, RAW_TABLES[spec.name]), spec, root, outputs=outputs).checked()
    return spark.read.parquet(out.path(dataset))


def hitting_cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, type and number the raw hitting feed; writes the CSV folder and Parquet dataset."""
    return _published(spark, source_dir, HITTING, ("csv",), HITTING.parquet_table)


def pitching_cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, type and number the raw pitching feed; writes the CSV folder and Parquet dataset."""
    return _published(spark, source_dir, PITCHING, ("csv",), PITCHING.parquet_table)


def master_hitting(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fixed 18-column master hitting table, written as its Parquet dataset."""
    return _published(spark, source_dir, HITTING, ("master",), HITTING.master_table)


def master_pitching(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fixed 21-column master pitching table, written as its Parquet dataset."""
    return _published(spark, source_dir, PITCHING, ("master",), PITCHING.master_table)


def query_hitting(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine-column hitting query table, written as its Parquet dataset."""
    return _published(spark, source_dir, HITTING, ("query",), HITTING.query_table)


def query_pitching(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine-column pitching query table, written as its Parquet dataset."""
    return _published(spark, source_dir, PITCHING, ("query",), PITCHING.query_table)


def cleaned_rows_numbered(spark: SparkSession, source_dir: str, spec: DatasetSpec) -> DataFrame:
    """Cleaned and numbered rows of one feed, not written anywhere (for derived checks)."""
    return clean(read_table(spark, source_dir, RAW_TABLES[spec.name]), spec)


def master_rows_numbered(spark: SparkSession, source_dir: str, spec: DatasetSpec) -> DataFrame:
    """The master table of one feed, not written anywhere.

    Only its own columns are numbered. Others could merely order rows that agree in all of these.
    """
    rows = project(clean_rows(read_table(spark, source_dir, RAW_TABLES[spec.name]), spec), spec.master_columns[1:])
    return with_sequential_id(rows, rows.columns, spec.id_column, as_int=True)


def transform_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both raw feeds to the eight file outputs in a fresh run folder; rows per output."""
    root = new_run_folder(spark, "transform")
    raws = {feed: read_table(spark, source_dir, table) for feed, table in RAW_TABLES.items()}
    return transform(spark, raws, root)


def conform_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw pitching row renamed and leniently cast to the master columns (no id)."""
    return conform_master(read_table(spark, source_dir, "pitching_raw"), PITCHING)


def drop_incomplete_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw hitting rows with a value in every column (text such as NaN or -- is a value)."""
    return drop_incomplete(read_table(spark, source_dir, "batting_raw"))


def pitching_without_sentinels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw pitching rows with the exact token -- in save_opportunity turned into NULL."""
    return null_sentinels(read_table(spark, source_dir, "pitching_raw"), ["save_opportunity"], ("--",))


def hitting_without_excluded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw hitting rows whose player name is present and not on the exclusion list."""
    return exclude_values(read_table(spark, source_dir, "batting_raw"), "player_name",
                          HITTING.exclusions["player_name"])


def numbered_batting_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw hitting row numbered 1..N by name, then every other column in table order."""
    raw = read_table(spark, source_dir, "batting_raw")
    return with_sequential_id(raw, raw.columns, "id")


__all__ = [
    "clean",
    "cleaned_rows_numbered",
    "conform_types",
    "drop_incomplete_rows",
    "hitting_cleaned",
    "hitting_without_excluded",
    "master_hitting",
    "master_pitching",
    "master_rows_numbered",
    "master_table",
    "numbered_batting_raw",
    "pitching_cleaned",
    "pitching_without_sentinels",
    "publish_feed",
    "query_hitting",
    "query_pitching",
    "query_table",
    "tables",
    "transform",
    "transform_run",
]
