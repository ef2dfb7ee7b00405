"""Jobs over the work-item landing tables: each takes (spark, root) and returns a DataFrame."""
