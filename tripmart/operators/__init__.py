"""Generic DataFrame operators: cleaning, enrichment, star schema, metrics and integrity."""
