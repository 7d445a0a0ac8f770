"""Readers for the operational source tables and their declared schemas."""

from reelhouse.sources.declared import DECLARED_SOURCES, SOURCE_TABLES, declared_schema
from reelhouse.sources.tables import CatalogSources, JdbcSources, ParquetSources, Sources, parquet_sources

__all__ = [
    "DECLARED_SOURCES",
    "SOURCE_TABLES",
    "CatalogSources",
    "JdbcSources",
    "ParquetSources",
    "Sources",
    "declared_schema",
    "parquet_sources",
]
