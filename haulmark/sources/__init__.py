"""Table schemas, readers, landing-table access and table writes."""
