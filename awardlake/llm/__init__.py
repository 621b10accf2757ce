"""Text preprocessing for language models: filtering, deduplication, redaction, tokenization and archives."""
