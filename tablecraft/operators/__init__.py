"""DataFrame operators: each takes DataFrames and returns a DataFrame, starts no session and does no I/O."""
