"""Batch jobs that transform guide pages into published links and keep the stored tables up to date."""
