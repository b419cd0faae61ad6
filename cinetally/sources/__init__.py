"""Event sources: topics, landing folders and recorded datasets."""
