"""Data quality reports on rejected, duplicate, missing and late records and their causes."""
