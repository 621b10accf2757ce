"""Batch jobs that read one stage of the lake, apply operators and write the next stage."""
