"""Jobs of the form (spark, tables_dir) -> DataFrame: loads, config-driven runs and reports."""
