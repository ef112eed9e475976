"""Query plans: one function per named query, taking (spark, data_dir)."""
