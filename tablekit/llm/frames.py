"""Small helpers shared by the operators: session settings, written steps, free column names."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.session import configure, read_table, work_dir
from tablekit.sinks.files import remove_own

# Rows handed to Python at once. Texts may be long, so a batch stays small.
ROWS_PER_BATCH = 500

# Shuffle files are removed with the step that needed them: steps are written,
# and read from there.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders of the tables that this process wrote.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings for operators that hand texts or vectors to Python."""
    configure(spark).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    spark.conf.set(FREE_SHUFFLES, "true")
    return spark


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir``, with the session prepared for it."""
    return read_table(prepare(spark), data_dir, name)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    The step runs once, every later use reads the files, and a lost executor
    costs no more than reading them again.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables made by :func:`written` that nothing will read any more."""
    for table in tables:
        remove_own(table.sparkSession, _FOLDERS.pop(table))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or the same with underscores until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with column ``name``, computed once per row however often it is used later.

    The optimizer copies the expression of a plain column into each place that
    uses it, also into functions that run for every element of an array. It
    doesn't do so with the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))
