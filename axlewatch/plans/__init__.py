"""Jobs that build and maintain the stored bronze, silver and gold tables."""
