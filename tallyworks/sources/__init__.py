"""Read CSV and workbook exports, and store tables and results as Parquet."""
