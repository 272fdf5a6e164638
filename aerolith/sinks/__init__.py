"""Writers for delimited text, Avro, catalog tables, keyed cells and databases."""
