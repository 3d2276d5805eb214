"""DataFrame transformations. They do not read source tables and write only scratch data."""
