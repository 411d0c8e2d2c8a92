"""Published warehouse runs and dataset exports.

A warehouse folder holds one sub-folder per load run. A run writes its five
tables first and a completion marker last; readers only ever open the newest
run that has the marker. Spark offers no multi-table transaction, so this is
how five tables are published together: a run that fails or stops part way is
never visible, and the previous run stays the one readers get.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from rollcall.schemas import WAREHOUSE_SCHEMAS

MARKER = "_PUBLISHED"
RUNS = "runs"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_marker(spark: SparkSession, folder: str, name: str = MARKER) -> None:
    fs, p = _fs(spark, f"{folder}/{name}")
    fs.create(p, True).close()


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder this process created in the same run (failed output)."""
    fs, p = _fs(spark, folder)
    if fs.exists(p):
        fs.delete(p, True)


def new_run_id() -> str:
    """Sortable and unique: UTC time to the microsecond, then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def run_folder(warehouse_dir: str, run_id: str) -> str:
    return f"{warehouse_dir.rstrip('/')}/{RUNS}/{run_id}"


def published_runs(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """Folders of all runs with a completion marker, oldest first."""
    folders = [run_folder(warehouse_dir, run_id)
               for run_id in list_dirs(spark, f"{warehouse_dir.rstrip('/')}/{RUNS}")]
    return [folder for folder in folders if path_exists(spark, f"{folder}/{MARKER}")]


def newest_published_run(spark: SparkSession, warehouse_dir: str) -> str | None:
    """Folder of the newest run with a completion marker, or None."""
    for run_id in reversed(list_dirs(spark, f"{warehouse_dir.rstrip('/')}/{RUNS}")):
        folder = run_folder(warehouse_dir, run_id)
        if path_exists(spark, f"{folder}/{MARKER}"):
            return folder
    return None


def run_concurrently(actions: dict[str, Callable[[], object]],
                     workers: int = 4) -> dict[str, object]:
    """Run independent Spark actions as concurrent jobs and return their results.

    Small jobs (a dimension write, an audit) leave most executors idle when
    run one after another; submitted together, Spark's scheduler shares the
    executors between them. The first failure is raised.
    """
    if len(actions) <= 1 or workers <= 1:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(actions))) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
        return {name: future.result() for name, future in futures.items()}


def write_tables(tables: dict[str, DataFrame], folder: str, workers: int = 4) -> None:
    """Write each table as Parquet into ``folder/<name>``, replacing what is
    there; independent tables are written as concurrent jobs."""
    run_concurrently({name: (lambda df=df, name=name:
                             df.write.mode("overwrite").parquet(f"{folder}/{name}"))
                      for name, df in tables.items()}, workers)


def read_tables(spark: SparkSession, folder: str,
                names: list[str] | None = None) -> dict[str, DataFrame]:
    """Warehouse tables of a run folder (all five by default), with their
    declared schemas."""
    return {name: spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(f"{folder}/{name}")
            for name in (names or list(WAREHOUSE_SCHEMAS))}


def read_published(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """The tables of the newest published run; raises when there is none."""
    folder = newest_published_run(spark, warehouse_dir)
    if folder is None:
        raise FileNotFoundError(f"no published run under {warehouse_dir}")
    return read_tables(spark, folder)


EXPORT_FORMATS = ("parquet", "csv", "json")
#: Quotes inside a field are doubled, and spaces at its ends are kept.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one small, ordered dataset as a single file in ``fmt``, replacing
    earlier output. CSV gets a header line; NULL is written as an empty field
    in CSV and as null in JSON lines, never as the text null. Empty text is a
    quoted empty field in CSV, and text with quotes, commas or line feeds is quoted."""
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"format must be one of {EXPORT_FORMATS}")
    writer = df.coalesce(1).write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_FORMAT).csv(path)
    elif fmt == "json":
        writer.option("ignoreNullFields", False).json(path)
    else:
        writer.parquet(path)


def read_dataset(spark: SparkSession, path: str, fmt: str = "parquet",
                 schema=None) -> DataFrame:
    """Read back a dataset written by :func:`write_dataset`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        # Without quotes an empty field is NULL; the marker can't be any field's text.
        return reader.options(**CSV_FORMAT, multiLine=True, nullValue="\u0000", emptyValue="").csv(path)
    if fmt == "json":
        return reader.json(path)
    return reader.parquet(path)
