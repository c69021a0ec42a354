"""DataFrame transforms that take DataFrames and parameters, independent of table locations."""
