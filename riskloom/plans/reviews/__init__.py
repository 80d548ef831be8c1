"""Jobs that process scraped review pages and tweets."""
