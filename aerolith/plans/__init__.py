"""End-to-end jobs of the form ``job(spark, tables_dir) -> DataFrame``."""
