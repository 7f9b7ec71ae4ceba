"""Dataset generation stages. Each takes DataFrames, writes files and tables, and reports skipped input."""
