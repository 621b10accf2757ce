"""Readers and writers for the data lake's directories, tables and catalog."""
