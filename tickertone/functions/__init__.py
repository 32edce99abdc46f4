"""Column expressions for batch and streaming DataFrames. They perform no reads or shuffles."""
