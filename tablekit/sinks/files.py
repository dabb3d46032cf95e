"""Publishing results: one named CSV file, Parquet datasets, file-system helpers.

Driver-side file operations go through Hadoop's ``FileSystem`` of the
session, so the same code works on local disks, HDFS and object stores that
Hadoop can reach. Only file metadata passes through the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablekit.session import work_dir


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, root: str) -> list[tuple[str, int, int]]:
    """Every file under ``root`` at any depth as ``(path, size, modified_ms)``.

    Unlike Spark's file sources this listing keeps empty files and names
    starting with ``_`` or ``.``.
    """
    fs, p = _path(spark, root)
    if not fs.exists(p):
        return []
    found = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        status = it.next()
        found.append((status.getPath().toString(), int(status.getLen()), int(status.getModificationTime())))
    return found


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` onto ``target``, replacing a file already there."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fs = dst.getFileSystem(conf)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    checksummed = jvm.java.lang.Class.forName("org.apache.hadoop.fs.ChecksumFileSystem")
    if checksummed.isInstance(fs):
        # A local file system keeps .crc side files; move the data file alone.
        raw = fs.getRawFileSystem()
        if not raw.rename(src, dst):
            raise OSError(f"could not move {source} to {target}")
        return
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    rename_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_options[0] = overwrite
    context.rename(src, dst, rename_options)


def replace_folder(spark: SparkSession, source: str, target: str) -> None:
    """Put the finished folder ``source`` in place of ``target`` by renames.

    The old ``target`` (if any) is moved aside, ``source`` renamed onto its
    name, and the old copy removed; readers never see a half-written folder,
    only, for the moment between the two renames, a missing one.
    """
    fs, src = _path(spark, source)
    _, dst = _path(spark, target)
    jvm = spark.sparkContext._jvm
    aside = jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}.replaced-{uuid.uuid4().hex[:12]}")
    had_old = fs.exists(dst)
    if had_old and not fs.rename(dst, aside):
        raise OSError(f"could not move {target} aside")
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")
    if had_old:
        fs.delete(aside, True)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (never an input path)."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


# Options that make Spark's CSV writer produce plain RFC 4180 text: quotes
# escaped by doubling, no trimming, ISO dates and timestamps without zones.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "nullValue": "",
    "emptyValue": '""',
}


def write_single_csv(df: DataFrame, target: str, order: list | None = None) -> str:
    """Publish ``df`` as exactly one CSV file named ``target`` with a header line.

    The rows are gathered into one task only at the final write (reports are
    small by design), written to a fresh folder of this run, and the single
    part file is moved onto ``target``, replacing an earlier file of that
    name. Returns ``target``.
    """
    spark = df.sparkSession
    staging = work_dir(spark, "csv-publish")
    one = df.repartition(1)
    if order:
        one = one.sortWithinPartitions(*order)
    one.write.options(**CSV_WRITE_OPTIONS).csv(staging)
    parts = [p for p, _, _ in list_files(spark, staging) if p.rsplit("/", 1)[-1].startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file, found {len(parts)}")
    replace_file(spark, parts[0], target)
    remove_own(spark, staging)
    return target


def read_report_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a published CSV report back, with its declared schema when given."""
    reader = spark.read.options(**CSV_WRITE_OPTIONS).option("multiLine", "true")
    return (reader.schema(schema) if schema else reader).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a Parquet dataset at ``path``, replacing any earlier dataset there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
