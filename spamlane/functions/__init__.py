"""Column expressions: built-in Spark functions composed into the text, label, hashing and metric rules."""
