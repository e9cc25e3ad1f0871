"""Ready-made jobs over the landed tables: each reads a folder of tables and returns a DataFrame."""
