"""Card payment jobs."""
