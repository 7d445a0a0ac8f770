"""Declared definitions of the six warehouse tables, and checks against them.

Spark does not enforce these on its own: a cast to ``VARCHAR(n)`` checks no
length and a Parquet table accepts NULL in a NOT NULL column. ``conform``
enforces them in one projection that raises on the first bad value, and
``violations`` counts every bad value without stopping.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.star import build_dim_date, build_star
from reelhouse.sources.tables import parquet_sources

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


@dataclass(frozen=True)
class ColumnDef:
    """One declared column: name, SQL type and whether NULL is allowed."""

    name: str
    sql_type: str
    nullable: bool = False

    @property
    def base(self) -> str:
        return self.sql_type.split("(")[0].strip().upper()

    @property
    def length(self) -> int | None:
        if "(" not in self.sql_type:
            return None
        return int(self.sql_type.split("(")[1].rstrip(")"))

    @property
    def spark_type(self) -> str:
        return {"INT": "int", "VARCHAR": "string", "CHAR": "string", "DATE": "date"}[self.base]


def _defs(*cols: tuple[str, str]) -> tuple[ColumnDef, ...]:
    return tuple(ColumnDef(n, t) for n, t in cols)


# Declared columns of the warehouse tables; every column is NOT NULL.
DEFINITIONS: dict[str, tuple[ColumnDef, ...]] = {
    "dim_customer": _defs(("sk_customer", "INT"), ("name", "VARCHAR(100)"), ("email", "VARCHAR(100)")),
    "dim_staff": _defs(("sk_staff", "INT"), ("name", "VARCHAR(100)"), ("email", "VARCHAR(100)")),
    "dim_store": _defs(
        ("sk_store", "INT"),
        ("name", "VARCHAR(100)"),
        ("address", "VARCHAR(50)"),
        ("city", "VARCHAR(50)"),
        ("state", "VARCHAR(20)"),
        ("country", "VARCHAR(50)"),
    ),
    "dim_film": _defs(
        ("sk_film", "INT"),
        ("rating_code", "VARCHAR(20)"),
        ("film_duration", "INT"),
        ("rental_duration", "INT"),
        ("language", "CHAR(20)"),
        ("release_year", "INT"),
        ("title", "VARCHAR(255)"),
    ),
    "dim_date": _defs(
        ("sk_date", "INT"), ("date", "DATE"), ("quarter", "INT"), ("year", "INT"), ("month", "INT"), ("day", "INT")
    ),
    "fact_rental": _defs(
        ("sk_customer", "INT"),
        ("sk_date", "INT"),
        ("sk_store", "INT"),
        ("sk_film", "INT"),
        ("sk_staff", "INT"),
        ("count_rentals", "INT"),
    ),
}


def _rules(col: Column, d: ColumnDef) -> list[tuple[str, Column]]:
    """(violation kind, condition) pairs for one column."""
    checks = []
    if not d.nullable:
        checks.append(("null", col.isNull()))
    if d.length is not None:
        checks.append(("too_long", F.length(col) > d.length))
    if d.base == "INT":
        checks.append(("out_of_range", (col < INT_MIN) | (col > INT_MAX)))
    return checks


def conform(df: DataFrame, table: str, definition: tuple[ColumnDef, ...] | None = None) -> DataFrame:
    """Cast ``df`` to the declared columns, in declared order.

    Raises at run time, naming table and column, on a NULL in a NOT NULL
    column, text longer than its declared length in characters, or an integer
    outside the 32-bit range. CHAR(n) text is blank-padded to n.
    """
    definition = definition or DEFINITIONS[table]
    out = []
    for d in definition:
        col = F.col(d.name)
        guarded = None
        for kind, bad in _rules(col, d):
            fail = F.raise_error(F.lit(f"{table}.{d.name} violates its definition {d.sql_type}: {kind}"))
            guarded = F.when(bad, fail) if guarded is None else guarded.when(bad, fail)
        value = col if guarded is None else guarded.otherwise(col)
        if d.base == "CHAR":
            value = F.rpad(value, d.length, " ")
        out.append(value.cast(d.spark_type).alias(d.name))
    return df.select(*out)


def violations(df: DataFrame, table: str, definition: tuple[ColumnDef, ...] | None = None) -> DataFrame:
    """Rows breaking each declared rule: (table_name, column_name, violation, bad_rows).

    One aggregation pass over the table; rules with no bad row are omitted.
    """
    definition = definition or DEFINITIONS[table]
    aggs, labels = [], []
    for d in definition:
        for kind, bad in _rules(F.col(d.name), d):
            label = f"c{len(labels)}"
            labels.append((label, d.name, kind))
            aggs.append(F.count(F.when(bad, F.lit(1))).alias(label))
    counts = df.agg(*aggs)
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(col).alias("column_name"), F.lit(kind).alias("violation"), F.col(label).alias("bad_rows")
                    )
                    for label, col, kind in labels
                ]
            )
        ).alias("v")
    )
    return stacked.select(
        F.lit(table).alias("table_name"), "v.column_name", "v.violation", "v.bad_rows"
    ).where(F.col("bad_rows") > 0)


def conform_to_definition(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension cast to its declared definition, failing on any violation."""
    return conform(build_dim_date(parquet_sources(spark, source_dir)["rental"]), "dim_date")


def validate_definitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the declared definitions, per table, column and kind, over all six tables."""
    tables = build_star(parquet_sources(spark, source_dir)).as_dict()
    result = None
    for name, df in tables.items():
        v = violations(df, name)
        result = v if result is None else result.unionByName(v)
    return result


def _violation_sql(table: str, source: str) -> str:
    parts = []
    for d in DEFINITIONS[table]:
        for kind in ("null", "too_long", "out_of_range"):
            if kind == "null":
                cond = f"{d.name} IS NULL"
            elif kind == "too_long" and d.length is not None:
                cond = f"length({d.name}) > {d.length}"
            elif kind == "out_of_range" and d.base == "INT":
                cond = f"({d.name} < {INT_MIN} OR {d.name} > {INT_MAX})"
            else:
                continue
            parts.append(
                f"SELECT '{table}' AS table_name, '{d.name}' AS column_name, '{kind}' AS violation, "
                f"count(*) AS bad_rows FROM ({source}) t WHERE {cond}"
            )
    return "\nUNION ALL\n".join(parts)


def validate_definitions_sql() -> str:
    """The violation counts in SQL over the source tables."""
    from reelhouse.plans import star

    sources = {
        "dim_customer": star.DIM_CUSTOMER_SQL,
        "dim_staff": star.DIM_STAFF_SQL,
        "dim_store": star.DIM_STORE_SQL,
        "dim_film": star.DIM_FILM_SQL,
        "dim_date": star.DIM_DATE_SQL,
        "fact_rental": star.FACT_RENTAL_SQL,
    }
    body = "\nUNION ALL\n".join(_violation_sql(t, s) for t, s in sources.items())
    return f"SELECT * FROM (\n{body}\n) v WHERE bad_rows > 0"


VALIDATE_DEFINITIONS_SQL = validate_definitions_sql()

CONFORM_TO_DEFINITION_SQL = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INT) AS sk_date, d AS date,
       CAST(quarter(d) AS INT) AS quarter, CAST(year(d) AS INT) AS year,
       CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day
FROM (SELECT DISTINCT CAST(rental_date AS DATE) AS d FROM rental) x
"""
