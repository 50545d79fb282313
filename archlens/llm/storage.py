"""Shared storage for the document operators: staged tables, and files written by tasks.

Both lie below the folder that ``spark.checkpoint.dir`` names, which the driver and all
executors reach.  A task that is repeated after a lost executor writes a file of its own; only
the file that the surviving attempt reports is ever read.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from archlens.session import configure, scratch_path

#: Most rows of document keys that a join may broadcast: about 100 MB once hashed.
BROADCAST_ROWS = 1_000_000
LAST = (1 << 63) - 1


_has_package: set[str] = set()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings, use small Arrow batches, since texts may be long,
    and give the executors this package, which their Python code imports."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    context = spark.sparkContext
    if context.applicationId not in _has_package:
        package = Path(__file__).parents[1]
        archive = Path(tempfile.mkdtemp(), f"{package.name}.zip")
        with zipfile.ZipFile(archive, "w") as z:
            for module in package.rglob("*.py"):
                z.write(module, module.relative_to(package.parent))
        context.addPyFile(str(archive))
        _has_package.add(context.applicationId)
    return spark


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read back: computed once, and safe from lost executors."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_order() -> Column:
    """The id, by which documents are ranked; one without an id comes last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))


def given_id(order: str) -> Column:
    """The id that ``document_order`` was made from."""
    return F.nullif(F.col(order), F.lit(LAST))


def document_ref() -> Column:
    """A key for joins that also holds for null or repeated ids: the id's rank with a hash of the text."""
    return F.struct(document_order().alias("doc_order"), F.xxhash64("text").alias("text_hash"))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """A staged table of distinct keys, to be broadcast if counting shows that it is small, else joined by a shuffle."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def only_documents(docs: DataFrame, refs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``ref`` is among those of the staged table ``refs``; no text is shuffled if these are few."""
    return docs.join(broadcast_if_small(refs.select("ref")), "ref", "left_semi")


def kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``decisions`` (``doc_order, text_hash, kept``, one per row) keep.

    Where several rows have the same id and text, and one of them is kept, one remains.
    """
    by_ref = decisions.groupBy(F.struct("doc_order", "text_hash").alias("ref")).agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    special = staged(by_ref.where("NOT kept OR n > 1"), "decisions")
    rows = docs.select(document_ref().alias("ref"), F.struct(*docs.columns).alias("row"))
    rest = rows.join(broadcast_if_small(special.select("ref")), "ref", "left_anti")
    repeated = special.where("kept").select("ref")
    if not repeated.isEmpty():
        rest = rest.union(only_documents(rows, repeated).dropDuplicates(["ref"]))
    return rest.select("row.*")


def shared_folder(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, name)


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, object]]:
    """A fresh file below ``folder``, opened for writing: ``(name, stream)``."""
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with system.open_output_stream(f"{root}/{name}", compression=None, buffer_size=1 << 20) as stream:
        yield name, stream


def open_file(folder: str, name: str):
    """A file that ``new_file`` wrote, for reading at any position."""
    system, root = fs.FileSystem.from_uri(folder)
    return system.open_input_file(f"{root}/{name}")
