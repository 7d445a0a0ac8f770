"""Writers for warehouse tables: catalog, Parquet folders and JDBC."""
