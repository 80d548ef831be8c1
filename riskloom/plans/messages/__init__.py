"""Jobs that process free-text messages."""
