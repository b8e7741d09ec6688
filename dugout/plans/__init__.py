"""Query plans: one function of (spark, data_dir) per query, with SQL statements of their results."""
