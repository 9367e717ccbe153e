"""Outputs: side outputs and per-batch files, snapshot upserts, hashes, search documents, topics and JDBC."""
