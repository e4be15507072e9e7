"""Jobs over a folder of source tables: each takes ``(spark, source_dir)``, reads the
tables it needs with their declared schemas and returns the result DataFrame."""
