"""Data profiling for any table: row counts, data types, null counts and value frequencies."""
