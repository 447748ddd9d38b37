"""Report writers: partitioned, replaceable by rerun, read back with a schema."""
