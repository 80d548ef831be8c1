"""Vehicle listing jobs."""
