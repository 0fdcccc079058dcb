"""Create the star schema, load it from the raw files and query it with SQL."""
