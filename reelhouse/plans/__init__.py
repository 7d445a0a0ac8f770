"""Jobs and reports: each module builds tables from source DataFrames."""
