"""Jobs: read tables from a folder or store, run operators, write results."""
