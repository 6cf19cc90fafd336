"""Table operators that take DataFrames and either return a DataFrame or update a stored table."""
