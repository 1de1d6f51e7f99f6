"""Streaming jobs. Each maintains the tables of one store and resumes from its checkpoint."""
