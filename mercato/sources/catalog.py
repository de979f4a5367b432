"""Department namespaces in the session catalog.

Final tables live in folders; this module exposes them to SQL users as views
in one database per department (``hr``, ``it``, ``finance``,
``sales_marketing``, ``shared``), so a dashboard can query
``sales_marketing.store_sales_final`` without knowing where the files are.
Re-registering after a refresh points a name at the newest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEPARTMENTS = ("hr", "it", "finance", "sales_marketing", "shared")
# Final table name and department of each maintained feed.
FINAL_TABLES = {
    "devices": ("it", "it_infrastructure_final"),
    "device_events": ("it", "it_live_table_processed"),
    "expenses": ("finance", "finance_expenses_final"),
    "revenue": ("finance", "revenue_final"),
    "reviews": ("hr", "employee_performance_final"),
    "attendance": ("hr", "employee_attendance_final"),
    "employees": ("hr", "employee_data_final"),
    "campaigns": ("sales_marketing", "marketing_campaign_final"),
    "stores": ("sales_marketing", "store_locations_final"),
    "store_sales": ("sales_marketing", "store_sales_final"),
}


def create_departments(spark: SparkSession, root: str) -> None:
    """Create the department databases, their folders under ``root``."""
    for name in DEPARTMENTS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{root.rstrip('/')}/{name}.db'")


# What readers without a role see of the protected columns; the same masks as in functions.masking, as SQL.
MASKS = {
    "email": "'XXX@' || split_part(email, '@', 2)",
    "phone": "'XXX-XXX-' || right(phone, 4)",
    "contact_info": "'XXX-XXX-' || right(contact_info, 4)",
    "budget": "CAST(NULL AS BIGINT)",
}


def masked_sql(query: str, columns: list[str]) -> str:
    """``query`` with its protected columns masked, so that a view over it shows no other value to anyone."""
    shown = ", ".join(f"{MASKS[name]} AS {name}" if name in MASKS else f"`{name}`" for name in columns)
    return f"SELECT {shown} FROM ({query})"


# The two shared views, over the published tables, so that they show whatever those hold when they are read.
SHARED_VIEWS = {
    "sales_marketing_store_joined": """
        SELECT s.*, l.city, l.contact_info, l.extension, l.region, l.store_manager, l.store_name
        FROM sales_marketing.store_sales_final s LEFT JOIN sales_marketing.store_locations_final l ON s.store_id = l.store_id""",
    # Each side is summed per store first; the row counts of the other side then multiply its total, as joining the lines would.
    "store_performance_view": """
        WITH r AS (SELECT store_id, sum(revenue_amount) AS total, count(*) AS lines FROM finance.revenue_final GROUP BY store_id),
        s AS (SELECT store_id, sum(total_sale) AS total, count(*) AS lines FROM sales_marketing.store_sales_final GROUP BY store_id)
        SELECT l.store_id, l.city, l.store_manager, l.store_name, l.contact_info, l.extension,
               CAST(sum(r.total * coalesce(s.lines, 1)) AS DOUBLE) AS total_revenue, CAST(sum(s.total * r.lines) AS BIGINT) AS total_sale
        FROM r LEFT JOIN s ON r.store_id = s.store_id LEFT JOIN sales_marketing.store_locations_final l ON r.store_id = l.store_id
        GROUP BY l.store_id, l.city, l.store_manager, l.store_name, l.contact_info, l.extension
        ORDER BY l.store_id NULLS LAST""",
}


def release_name(spark: SparkSession, name: str) -> None:
    """Free a name that a view or an external table holds; its files stay. A table that owns its files is refused."""
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind not in ("VIEW", "EXTERNAL"):
        raise ValueError(f"{name} is a {kind.lower()} table, which would be deleted with its rows")
    spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")


def define_view(spark: SparkSession, database: str, name: str, query: str) -> str:
    """(Re)define ``database.name``. The view runs ``query`` whenever it is read; returns the full name."""
    release_name(spark, f"{database}.{name}")
    spark.sql(f"CREATE VIEW {database}.{name} AS {query}")
    return f"{database}.{name}"


def publish_table(spark: SparkSession, rows: DataFrame, database: str, name: str, path: str) -> None:
    """Publish rows as ``database.name``, with their files in the new folder ``path``.

    A table without protected columns is a typed table that SQL users can append to. One with protected columns is
    a view that shows their masks.
    """
    if set(rows.columns) & set(MASKS):
        rows.write.parquet(path)
        define_view(spark, database, name, masked_sql(f"SELECT * FROM parquet.`{path}`", rows.columns))
    else:
        release_name(spark, f"{database}.{name}")
        rows.write.option("path", path).saveAsTable(f"{database}.{name}")


def publish_departments(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> list[str]:
    """Publish the final table of every feed in ``tables`` and both shared views; returns their full names."""
    create_departments(spark, root)
    for feed, rows in tables.items():
        publish_table(spark, rows, *FINAL_TABLES[feed], f"{root.rstrip('/')}/tables/{feed}")
    shared = [define_view(spark, "shared", name, query) for name, query in SHARED_VIEWS.items()]
    return [".".join(FINAL_TABLES[feed]) for feed in tables] + shared


def describe_columns(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per column of the named tables: its type, how many values it has, and its greatest text."""
    found = None
    for full in names:
        table, (database, name) = spark.table(full), full.split(".")
        columns = [F.struct(
            F.lit(field.name.lower()).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"), F.count(field.name).alias("filled"),
            (F.max(field.name) if field.dataType.simpleString() == "string" else F.lit(None).cast("string")).alias("greatest_text")) for field in table.schema]
        rows = table.agg(F.array(*columns).alias("columns")).select(F.lit(database).alias("database_name"), F.lit(name).alias("table_name"), F.inline("columns"))
        found = rows if found is None else found.unionByName(rows)
    return found


def register_view(spark: SparkSession, database: str, name: str, path: str,
                  columns: list[str] | None = None) -> str:
    """(Re)point ``database.name`` at the Parquet folder ``path``; returns the full name."""
    select = ", ".join(f"`{c}`" for c in columns) if columns else "*"
    return define_view(spark, database, name, f"SELECT {select} FROM parquet.`{path}`")


def drop_view(spark: SparkSession, full_name: str) -> None:
    spark.sql(f"DROP VIEW IF EXISTS {full_name}")
