"""Hospital admissions: a star schema and reports built from the change feed of a silver table."""
