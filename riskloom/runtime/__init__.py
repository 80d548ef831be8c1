"""Sessions, the shared folder, and repeated numeric passes over a table."""
