"""Import and export jobs for files, documents and databases."""
