"""Jobs over named tables under a root folder: each takes (spark, root) and returns a DataFrame."""
