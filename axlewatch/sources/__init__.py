"""Data sources: broker topics, message folders, CSV landing folders and recorded datasets."""
