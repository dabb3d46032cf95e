"""Constrained load and cascading delete of the retail tables.

Stored tables are Parquet folders under a warehouse root, one per target. A
load reads each source file, checks every rule of the target's
:class:`~tablekit.quality.constraints.TableSpec` against the file and the
stored tables, and appends the typed rows only when no row breaks a rule.
Parents load before children, and a child whose parent was rejected is
skipped. Only the count of violating rows comes back to the driver. A
quarantined load judges row by row instead: it loads every good row and sets
the others aside with their reasons.

Appends go through Spark's file commit protocol, so a failed job leaves the
stored table as it was. Concurrent writers to one warehouse are not
coordinated; run one load at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions import strict_long, strip_ws
from tablekit.operators import bounded_broadcast
from tablekit.quality.constraints import (
    CUSTOMERS,
    PRODUCTS,
    RETAIL_TABLES,
    TRANSACTIONS,
    TableSpec,
    broken_rules,
    rule_breaches,
    trim_all,
    typed,
)
from tablekit.session import materialize, read_table, work_dir
from tablekit.sinks.files import path_exists

STATUS_SCHEMA = (
    "table_name STRING, status STRING, rows_read BIGINT, rows_loaded BIGINT, violating_rows BIGINT"
)
QUARANTINE_SCHEMA = (
    "table_name STRING, fields MAP<STRING, STRING>, reasons ARRAY<STRUCT<rule: STRING, column_name: STRING>>"
)


@dataclass
class LoadResult:
    table_name: str
    status: str
    rows_read: int
    rows_loaded: int
    violating_rows: int


def create_tables(spark: SparkSession, warehouse: str, specs=RETAIL_TABLES) -> None:
    """Create each typed table as an empty Parquet dataset unless it already exists."""
    for spec in specs:
        path = f"{warehouse}/{spec.name}"
        if not path_exists(spark, path):
            spark.createDataFrame([], spec.ddl()).write.parquet(path)


def stored(spark: SparkSession, warehouse: str, spec: TableSpec) -> DataFrame:
    """The stored rows of a typed table."""
    return spark.read.schema(spec.ddl()).parquet(f"{warehouse}/{spec.name}")


def constrained_load(
    spark: SparkSession,
    sources: dict[str, DataFrame | None],
    warehouse: str,
    specs=RETAIL_TABLES,
) -> DataFrame:
    """Load each source into its typed table, whole or not at all, parents first.

    ``sources`` maps a target name to its text DataFrame (``None`` when the
    file is missing, which is reported; tables that refer to it are judged
    against what is stored). Returns one status row per target: loaded,
    rejected, skipped (a parent was not accepted) or missing. Skipped tables are
    judged too, so that ``violating_rows`` shows what else is wrong.
    """
    create_tables(spark, warehouse, specs)
    results: list[LoadResult] = []
    refused: set[str] = set()
    for spec in _parents_first(specs):
        source = sources.get(spec.name)
        if source is None:
            results.append(LoadResult(spec.name, "missing", 0, 0, 0))
            continue
        trimmed = trim_all(source.select(*spec.column_names))
        judged = broken_rules(trimmed, spec, stored(spark, warehouse, spec), _parents(spark, warehouse, spec, specs))
        counts = judged.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.size("_broken") > 0).alias("bad")).first()
        skipped = any(r.parent in refused for r in spec.references)
        if skipped or counts["bad"]:
            refused.add(spec.name)
            status = "skipped" if skipped else "rejected"
            results.append(LoadResult(spec.name, status, counts["rows"], 0, counts["bad"]))
            continue
        if counts["rows"]:
            typed(trimmed, spec).write.mode("append").parquet(f"{warehouse}/{spec.name}")
        results.append(LoadResult(spec.name, "loaded", counts["rows"], counts["rows"], 0))
    rows = [(r.table_name, r.status, r.rows_read, r.rows_loaded, r.violating_rows) for r in results]
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def _parents(spark: SparkSession, warehouse: str, spec: TableSpec, specs) -> dict[str, DataFrame]:
    """The stored rows of the tables that ``spec`` refers to."""
    return {r.parent: stored(spark, warehouse, _spec(specs, r.parent)) for r in spec.references}


def quarantined_load(
    spark: SparkSession,
    sources: dict[str, DataFrame | None],
    warehouse: str,
    specs=RETAIL_TABLES,
) -> DataFrame:
    """Load every good row of each source, parents first, and set the bad rows aside.

    Rows equal in every trimmed field count as one. A row is bad if it breaks
    any rule, if its key also belongs to a different row of the file or is
    stored already, or if it refers to a parent row that was not loaded; so one
    bad parent takes its children along. Rows set aside are appended to
    ``<warehouse>/quarantine`` with the text of their ``fields`` and all their
    ``reasons``, and returned. Each file is judged once, and what was found is
    written before either part is stored, so every distinct row ends in exactly
    one place. A missing file loads nothing.
    """
    create_tables(spark, warehouse, specs)
    aside = f"{warehouse}/quarantine"
    spark.createDataFrame([], QUARANTINE_SCHEMA).write.mode("append").parquet(aside)
    for spec in _parents_first(specs):
        source = sources.get(spec.name)
        if source is None:
            continue
        rows = trim_all(source.select(*spec.column_names)).distinct()
        judged = materialize(
            broken_rules(rows, spec, stored(spark, warehouse, spec), _parents(spark, warehouse, spec, specs))
        )
        good = F.size("_broken") == 0
        typed(judged.where(good), spec).write.mode("append").parquet(f"{warehouse}/{spec.name}")
        fields = F.create_map(*[part for c in spec.column_names for part in (F.lit(c), F.col(c))])
        judged.where(~good).select(
            F.lit(spec.name).alias("table_name"), fields.alias("fields"), F.col("_broken").alias("reasons")
        ).write.mode("append").parquet(aside)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(aside)


def _spec(specs, name: str) -> TableSpec:
    return next(s for s in specs if s.name == name)


def _parents_first(specs) -> list[TableSpec]:
    ordered: list[TableSpec] = []
    pending = list(specs)
    while pending:
        ready = [s for s in pending if all(r.parent in {o.name for o in ordered} or r.parent == s.name
                                           for r in s.references)]
        if not ready:
            raise ValueError("table references form a cycle")
        ordered.extend(ready)
        pending = [s for s in pending if s not in ready]
    return ordered


def _retail_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame | None]:
    """The load file of each target; ``None`` where it is missing."""
    files = {"products": "products", "customers": "accounts", "transactions": "purchases"}
    return {
        target: read_table(spark, data_dir, name) if path_exists(spark, f"{data_dir}/{name}.parquet") else None
        for target, name in files.items()
    }


def constrained_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three retail files into a fresh warehouse and report each table's status."""
    warehouse = work_dir(spark, "retail-warehouse")
    return constrained_load(spark, _retail_sources(spark, data_dir), warehouse)


def quarantined_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the good rows of the three retail files into a fresh warehouse; returns the stored transactions."""
    warehouse = work_dir(spark, "retail-warehouse")
    quarantined_load(spark, _retail_sources(spark, data_dir), warehouse)
    return stored(spark, warehouse, TRANSACTIONS)


def _int_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


def _date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y/%m/%d') AS DATE) END")


def _judged_sql(spec: TableSpec, source: str, parents: dict[str, str], distinct: str = "") -> str:
    """SQL for the rows of one load file into empty target tables, typed (``t_``) and with ``bad``."""
    trimmed = ", ".join(f"NULLIF(trim({c.name}), '') AS {c.name}" for c in spec.columns)
    typed_cols = ", ".join(
        (_int_sql(c.name) if c.type == "int" else _date_sql(c.name) if c.type == "date" else c.name)
        + f" AS t_{c.name}"
        for c in spec.columns
    )
    rules = [f"{spec.key} IS NULL", f"t_{spec.key} IN (SELECT k FROM dup)"]
    for c in spec.columns:
        if c.required:
            rules.append(f"{c.name} IS NULL")
        if c.type in ("int", "date"):
            rules.append(f"({c.name} IS NOT NULL AND t_{c.name} IS NULL)")
        elif c.max_length is not None:
            rules.append(f"length({c.name}) > {c.max_length}")
    for _, check in spec.checks:
        rules.append(f"COALESCE(NOT ({check.replace('quantity', 't_quantity')}), FALSE)")
    for ref in spec.references:
        rules.append(f"(t_{ref.column} IS NOT NULL AND t_{ref.column} NOT IN (SELECT k FROM {parents[ref.parent]}))")
    return f"""
(WITH tr AS (SELECT {distinct} {trimmed} FROM {source}),
ty AS (SELECT *, {typed_cols} FROM tr),
dup AS (SELECT t_{spec.key} AS k FROM ty WHERE t_{spec.key} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
SELECT *, COALESCE({" OR ".join(rules)}, FALSE) AS bad FROM ty)"""


def _violations_sql(*args) -> str:
    """SQL counting the rows of a load file and those that break a rule."""
    return f"(SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE bad) AS bad FROM {_judged_sql(*args)})"


def _keys_sql(spec: TableSpec, source: str, counts: str) -> str:
    """SQL for the stored keys: those of the file, if it was accepted."""
    key_type = next(c for c in spec.columns if c.name == spec.key)
    k = _int_sql(f"NULLIF(trim({spec.key}), '')") if key_type.type == "int" else f"NULLIF(trim({spec.key}), '')"
    return f"(SELECT {k} AS k FROM {source} WHERE (SELECT bad FROM {counts}) = 0)"


# Reference SQL for a first load into empty tables: each file's rows and
# rule-breaking rows, and the status that follows from them, parents first.
CONSTRAINED_LOAD_SQL = f"""
WITH p AS {_violations_sql(PRODUCTS, 'products', {})},
c AS {_violations_sql(CUSTOMERS, 'accounts', {})},
pk AS {_keys_sql(PRODUCTS, 'products', 'p')},
ck AS {_keys_sql(CUSTOMERS, 'accounts', 'c')},
t AS {_violations_sql(TRANSACTIONS, 'purchases', {'products': 'pk', 'customers': 'ck'})}
SELECT 'products' AS table_name, CASE WHEN p.bad = 0 THEN 'loaded' ELSE 'rejected' END AS status,
       p.n AS rows_read, CASE WHEN p.bad = 0 THEN p.n ELSE 0 END AS rows_loaded, p.bad AS violating_rows FROM p
UNION ALL
SELECT 'customers', CASE WHEN c.bad = 0 THEN 'loaded' ELSE 'rejected' END, c.n,
       CASE WHEN c.bad = 0 THEN c.n ELSE 0 END, c.bad FROM c
UNION ALL
SELECT 'transactions',
       CASE WHEN p.bad > 0 OR c.bad > 0 THEN 'skipped' WHEN t.bad = 0 THEN 'loaded' ELSE 'rejected' END, t.n,
       CASE WHEN p.bad = 0 AND c.bad = 0 AND t.bad = 0 THEN t.n ELSE 0 END,
       t.bad
FROM t, p, c
"""

# Reference SQL for a first load row by row: the good transactions, whose
# products and customers are good rows themselves.
QUARANTINED_LOAD_SQL = f"""
WITH pk AS (SELECT t_product_id AS k FROM {_judged_sql(PRODUCTS, 'products', {}, 'DISTINCT')} WHERE NOT bad),
ck AS (SELECT t_customer_id AS k FROM {_judged_sql(CUSTOMERS, 'accounts', {}, 'DISTINCT')} WHERE NOT bad)
SELECT {", ".join(f"t_{c} AS {c}" for c in TRANSACTIONS.column_names)}
FROM {_judged_sql(TRANSACTIONS, 'purchases', {'products': 'pk', 'customers': 'ck'}, 'DISTINCT')} WHERE NOT bad
"""


def constrained_load_rerun_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load twice on the same files; the second run's status shows nothing loads twice."""
    warehouse = work_dir(spark, "retail-warehouse")
    constrained_load(spark, _retail_sources(spark, data_dir), warehouse)
    return constrained_load(spark, _retail_sources(spark, data_dir), warehouse)


def load_rule_breaches(spark: SparkSession, sources: dict[str, DataFrame]) -> DataFrame:
    """Rows of each load file breaking each rule, with parents taken from their own files.

    The detail behind ``violating_rows``: references are checked against the
    typed keys of the parent files, as if those were loaded.
    """
    typed_sources = {
        spec.name: typed(trim_all(sources[spec.name].select(*spec.column_names)), spec)
        for spec in RETAIL_TABLES
    }
    parts = [
        rule_breaches(trim_all(sources[spec.name].select(*spec.column_names)), spec, typed_sources)
        for spec in RETAIL_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_rule_breaches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three retail files and count the rows breaking each load rule."""
    return load_rule_breaches(spark, _retail_sources(spark, data_dir))


# --- cascading delete -------------------------------------------------------

def cascade_delete(
    spark: SparkSession,
    accounts: DataFrame,
    products: DataFrame,
    purchases: DataFrame,
    deleted_customers: DataFrame,
    deleted_products: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Delete parent rows and every transaction referring to them; write new snapshots.

    ``deleted_customers`` and ``deleted_products`` are boolean-flagged copies
    of ``accounts`` and ``products`` (column ``_delete``). A customer id held
    by any deleted row counts as deleted for the transactions. Children are
    removed with anti joins on the integer keys; the deleted key sets are
    broadcast when their checked row count allows.
    Returns row counts before, deleted and after for each table, taken from
    the written snapshots.
    """
    gone_customers = deleted_customers.where("_delete").select(
        strict_long("customer_id").alias("account_key")
    ).where(F.col("account_key").isNotNull()).distinct()
    gone_products = deleted_products.where("_delete").select(
        strict_long("product_id").alias("product_key")
    ).where(F.col("product_key").isNotNull()).distinct()

    kept_accounts = deleted_customers.where(~F.col("_delete")).drop("_delete")
    kept_products = deleted_products.where(~F.col("_delete")).drop("_delete")
    keyed = purchases.select(
        "*", strict_long("account_id").alias("account_key"), strict_long("product_id").alias("product_key")
    )
    kept_purchases = (
        keyed.join(bounded_broadcast(gone_customers), "account_key", "left_anti")
        .join(bounded_broadcast(gone_products), "product_key", "left_anti")
        .select(*purchases.columns)
    )
    snapshots = {
        "customers": (accounts, kept_accounts),
        "products": (products, kept_products),
        "transactions": (purchases, kept_purchases),
    }
    counts = []
    for name, (before, after) in snapshots.items():
        path = f"{out_dir}/{name}"
        after.write.mode("errorifexists").parquet(path)
        counts.append(before.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit("before").alias("side"), "n"))
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit("after").alias("side"), "n"))
    both = counts[0]
    for c in counts[1:]:
        both = both.unionByName(c)
    totals = both.groupBy("table_name").agg(
        F.sum(F.when(F.col("side") == "before", F.col("n"))).cast("bigint").alias("rows_before"),
        F.sum(F.when(F.col("side") == "after", F.col("n"))).cast("bigint").alias("rows_after"),
    )
    return totals.select(
        "table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"),
        "rows_after",
    )


def cascade_delete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete Texas customers and products 1 to 10 with their transactions; report counts."""
    accounts = read_table(spark, data_dir, "accounts")
    products = read_table(spark, data_dir, "products")
    purchases = read_table(spark, data_dir, "purchases")
    flagged_accounts = accounts.withColumn(
        "_delete", F.coalesce(strip_ws("state") == "TX", F.lit(False))
    )
    pid = strict_long("product_id")
    flagged_products = products.withColumn(
        "_delete", F.coalesce((pid >= 1) & (pid <= 10), F.lit(False))
    )
    out = work_dir(spark, "cascade-delete")
    return cascade_delete(spark, accounts, products, purchases, flagged_accounts, flagged_products, out)
