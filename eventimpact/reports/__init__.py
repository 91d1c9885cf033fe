"""The rain reports: flat tables, nested documents and printed text."""
