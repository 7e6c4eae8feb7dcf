"""DataFrame transformations that take DataFrames, keys and metrics as arguments and do not depend on input paths."""
