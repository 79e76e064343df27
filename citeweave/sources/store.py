"""Catalog and triple files: versioned snapshots, triple sets and N-Triples export.

A snapshot is written to a new version folder and becomes current only when a
commit marker is written after all its tables succeeded. Readers take the
greatest committed version, so a stopped write is never visible, a reader never
sees a table being overwritten, and a rerun simply commits a newer, identical
version. Nothing is ever deleted or overwritten in place.

Work folders live under the cluster's shared checkpoint folder
(`spark.checkpoint.dir`); only a local-mode session without that setting falls
back to a fresh temporary folder.
"""

from __future__ import annotations

import json
import tempfile
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT_MARKER = "_committed"
SCHEMAS = "_schemas"
XSD_STRING = "http://www.w3.org/2001/XMLSchema#string"


def shared_root(spark: SparkSession) -> str:
    """The shared work folder named by spark.checkpoint.dir (local sessions: a temp folder)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="citeweave-")
        spark.conf.set("spark.checkpoint.dir", folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/checkpoints")
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _version_name() -> str:
    return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                  partition_by: dict[str, str] | None = None, prefix: str | None = None) -> str:
    """Write all tables to a new version folder of `root`, then commit it. Returns the folder.

    `prefix` orders versions explicitly (a stream names them by batch id);
    without it versions are ordered by their write time.
    """
    partition_by = partition_by or {}
    name = _version_name() if prefix is None else f"{prefix}-{uuid.uuid4().hex[:8]}"
    version = f"{root.rstrip('/')}/{name}"

    def write(table: str) -> None:
        writer = tables[table].write.mode("errorifexists")
        if table in partition_by:
            writer = writer.partitionBy(partition_by[table])
        writer.parquet(f"{version}/{table}")

    # The tables are independent jobs; submitting them together lets the
    # scheduler run their stages side by side. Any failure is raised before
    # the commit marker is written, so the version stays invisible.
    with ThreadPoolExecutor(max_workers=max(1, min(len(tables), 8))) as pool:
        for done in [pool.submit(write, t) for t in tables]:
            done.result()
    schemas = [(json.dumps([name, df.schema.jsonValue()]),) for name, df in tables.items()]
    spark.createDataFrame(schemas, "value string").coalesce(1).write.text(f"{version}/{SCHEMAS}")
    spark.createDataFrame([(version,)], "value string").coalesce(1).write.text(
        f"{version}/{COMMIT_MARKER}"
    )
    return version


def current_version(spark: SparkSession, root: str, pattern: str = "v-*") -> str | None:
    """The greatest committed version folder of `root` whose name matches `pattern`, or None."""
    try:
        markers = spark.read.text(f"{root.rstrip('/')}/{pattern}/{COMMIT_MARKER}")
    except Exception as exc:  # no committed version yet
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    row = markers.agg(F.max("value").alias("v")).first()
    return row["v"] if row else None


def read_version(spark: SparkSession, version: str, names) -> dict[str, DataFrame]:
    """Tables of a version, with the columns they were written with; a table without rows has no files to tell them."""
    schemas = dict(json.loads(r.value) for r in spark.read.text(f"{version}/{SCHEMAS}").collect())
    return {n: spark.read.schema(StructType.fromJson(schemas[n])).parquet(f"{version}/{n}") for n in names}


def write_catalog(spark: SparkSession, cat, root: str) -> str:
    """Save the five catalog tables as a new committed version; publications by year."""
    return write_version(spark, root, cat.tables(), {"publications": "publication_year"})


def read_catalog(spark: SparkSession, version: str):
    from citeweave.operators.catalog import PUBLICATION_COLUMNS, TABLE_NAMES, Catalog

    t = read_version(spark, version, TABLE_NAMES)
    t["publications"] = t["publications"].select(*PUBLICATION_COLUMNS)
    return Catalog(**t)


def write_triples(triples: DataFrame, path: str) -> None:
    """Save a triple set partitioned by predicate, so a pattern on one term reads one folder.

    Most of a triple is the digits of hashed ids, which Zstandard packs into half the space.
    """
    triples.write.mode("errorifexists").option("compression", "zstd").partitionBy("predicate").parquet(path)


def read_triples(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("subject", "predicate", "object", "is_iri", "datatype")


def _escape_literal(c):
    for plain, escaped in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r")):
        c = F.replace(c, F.lit(plain), F.lit(escaped))
    return c


def ntriples_lines(triples: DataFrame) -> DataFrame:
    """One N-Triples line per distinct triple; literals escaped, typed when a datatype is set."""
    obj = F.when(
        F.col("is_iri"), F.concat(F.lit("<"), F.col("object"), F.lit(">"))
    ).otherwise(
        F.concat(
            F.lit('"'),
            _escape_literal(F.col("object")),
            F.lit('"'),
            F.when(F.col("datatype").isNotNull(), F.concat(F.lit("^^<"), F.col("datatype"), F.lit(">"))).otherwise(
                F.lit("")
            ),
        )
    )
    line = F.concat(
        F.lit("<"), F.col("subject"), F.lit("> <"), F.col("predicate"), F.lit("> "), obj, F.lit(" .")
    )
    return triples.select(line.alias("line")).distinct()


def write_ntriples(lines: DataFrame, path: str) -> None:
    """Write N-Triples text files (UTF-8), one line per triple."""
    lines.write.mode("errorifexists").text(path)
