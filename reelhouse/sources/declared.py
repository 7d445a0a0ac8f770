"""Declared columns and types of the ten operational source tables.

These are the columns the warehouse relies on, in source order. Reads apply
them so that extra source columns are tolerated and a column that cannot be
read as its declared type stops the job instead of producing wrong rows.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The ten source tables and their declared columns, as Spark DDL.
DECLARED_SOURCES: dict[str, str] = {
    "renter": (
        "customer_id BIGINT, store_id BIGINT, first_name STRING, last_name STRING, email STRING, "
        "address_id BIGINT, activebool BOOLEAN, create_date DATE, last_update TIMESTAMP_NTZ, active INT"
    ),
    "staff": (
        "staff_id BIGINT, first_name STRING, last_name STRING, address_id BIGINT, email STRING, "
        "store_id BIGINT, active BOOLEAN, username STRING, last_update TIMESTAMP_NTZ"
    ),
    "store": "store_id BIGINT, manager_staff_id BIGINT, address_id BIGINT, last_update TIMESTAMP_NTZ",
    "address": (
        "address_id BIGINT, address STRING, address2 STRING, district STRING, city_id BIGINT, "
        "postal_code STRING, phone STRING, last_update TIMESTAMP_NTZ"
    ),
    "city": "city_id BIGINT, city STRING, country_id BIGINT, last_update TIMESTAMP_NTZ",
    "country": "country_id BIGINT, country STRING, last_update TIMESTAMP_NTZ",
    "film": (
        "film_id BIGINT, title STRING, description STRING, release_year INT, language_id BIGINT, "
        "original_language_id BIGINT, rental_duration INT, rental_rate DOUBLE, length INT, "
        "replacement_cost DOUBLE, rating STRING, special_features ARRAY<STRING>, last_update TIMESTAMP_NTZ"
    ),
    "film_language": "language_id BIGINT, name STRING, last_update TIMESTAMP_NTZ",
    "inventory": "inventory_id BIGINT, film_id BIGINT, store_id BIGINT, last_update TIMESTAMP_NTZ",
    "rental": (
        "rental_id BIGINT, rental_date TIMESTAMP_NTZ, inventory_id BIGINT, customer_id BIGINT, "
        "return_date TIMESTAMP_NTZ, staff_id BIGINT, last_update TIMESTAMP_NTZ"
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(DECLARED_SOURCES)

# Id column of each source, used to slice parallel reads from a database.
SOURCE_KEYS: dict[str, str] = {
    "renter": "customer_id",
    "staff": "staff_id",
    "store": "store_id",
    "address": "address_id",
    "city": "city_id",
    "country": "country_id",
    "film": "film_id",
    "film_language": "language_id",
    "inventory": "inventory_id",
    "rental": "rental_id",
}


def declared_columns(table: str) -> list[str]:
    """Names of a source table's declared columns, in order (no session needed)."""
    return [part.split()[0] for part in DECLARED_SOURCES[table].split(", ")]


def declared_schema(table: str) -> StructType:
    """The declared schema of a source table."""
    return StructType.fromDDL(DECLARED_SOURCES[table])


_INTEGRAL_RANK = {ByteType: 1, ShortType: 2, IntegerType: 3, LongType: 4}


def _readable_as(actual: DataType, declared: DataType) -> bool:
    """True when values of ``actual`` convert to ``declared`` without loss."""
    if actual == declared:
        return True
    a, d = type(actual), type(declared)
    if a in _INTEGRAL_RANK and d in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[a] <= _INTEGRAL_RANK[d]
    if d is DoubleType and a in (FloatType, *_INTEGRAL_RANK):
        return True
    if d is TimestampNTZType and a in (TimestampNTZType, DateType):
        return True
    if d is TimestampType and a in (TimestampType, DateType):
        return True
    if isinstance(actual, ArrayType) and isinstance(declared, ArrayType):
        return _readable_as(actual.elementType, declared.elementType)
    return False


def schema_mismatches(table: str, actual: StructType) -> list[str]:
    """Why ``actual`` cannot be read as the table's declared schema (empty when it can)."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared_schema(table).fields:
        if field.name not in found:
            problems.append(f"{table}.{field.name}: missing")
        elif not _readable_as(found[field.name], field.dataType):
            problems.append(
                f"{table}.{field.name}: {found[field.name].simpleString()} is not {field.dataType.simpleString()}"
            )
    return problems


def check_declared(table: str, actual: StructType) -> None:
    """Raise ``TypeError`` naming every column that breaks the declaration."""
    problems = schema_mismatches(table, actual)
    if problems:
        raise TypeError("source does not match its declared schema: " + "; ".join(problems))
