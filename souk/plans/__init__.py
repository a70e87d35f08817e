"""Reports and jobs over the store."""
