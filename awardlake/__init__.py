"""Publish, ingest, catalog and summarise award records with PySpark."""
