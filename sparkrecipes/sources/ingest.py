"""Validated loading of raw play files into a clean, de-duplicated table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkrecipes.sources.snapshots import publish
from sparkrecipes.sources.tables import SCHEMAS


@dataclass(frozen=True)
class IngestResult:
    clean: str
    quarantine: str
    accepted_files: list[str]
    rejected_files: list[str]


def _schema(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema


def _matches(found: StructType, wanted: StructType) -> bool:
    have = {f.name: f.dataType for f in found.fields}
    return all(have.get(f.name) == f.dataType for f in wanted.fields)


def split_by_schema(spark: SparkSession, path: str, schema: StructType) -> tuple[list[str], list[str]]:
    """The files under `path` whose own schema holds every column of
    `schema` with its type, and the others. Only parquet footers are read.
    An error while reading one is raised, unless the file is no parquet."""
    files = spark.read.schema(schema).parquet(path).inputFiles()
    accepted, rejected = [], []
    for f in sorted(files):
        try:
            ok = _matches(spark.read.parquet(f).schema, schema)
        except Exception as error:
            # A storage fault says nothing about the file.
            if "is not a Parquet file" not in str(error):
                raise
            ok = False
        (accepted if ok else rejected).append(f)
    return accepted, rejected


def complete_rows(df: DataFrame, columns: list[str]):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def ingest_files(
    spark: SparkSession,
    input_path: str,
    clean_path: str,
    quarantine_path: str,
    schema_ddl: str = SCHEMAS["plays"],
    key: list[str] | None = None,
) -> IngestResult:
    """Load the files under `input_path` with a fixed schema into a clean table.

    Files whose schema does not match are rejected: not read, and listed in
    the result and in the table `<quarantine_path>_files`. Rows with a NULL in
    any column are written to the quarantine table; the other rows are
    de-duplicated on `key` (all columns by default) and written to the clean
    table. Each table gets a new snapshot, to be read with `read_latest`: a
    rerun on the same input gives the same rows, and a run that stops midway
    leaves the earlier ones in place. The clean table comes last.
    """
    schema = _schema(spark, schema_ddl)
    cols = schema.fieldNames()
    accepted, rejected = split_by_schema(spark, input_path, schema)
    if accepted:
        raw = spark.read.schema(schema).parquet(*accepted)
    else:
        raw = spark.createDataFrame([], schema)
    ok = complete_rows(raw, cols)
    names = spark.createDataFrame([(f,) for f in rejected], "file string")
    publish(names, f"{quarantine_path}_files")
    publish(raw.where(~ok), quarantine_path)
    publish(raw.where(ok).dropDuplicates(key or cols), clean_path)
    return IngestResult(clean_path, quarantine_path, accepted, rejected)
