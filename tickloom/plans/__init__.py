"""Jobs: each reads stored tables from a folder and returns one result DataFrame."""
