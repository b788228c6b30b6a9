"""Query plans: the inputs of one analysis, the derived relations shared by
its queries, and one function per query taking (spark, data_dir)."""
