"""Jobs that process the policy administration tables."""
