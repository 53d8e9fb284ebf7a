"""Inputs: the landed-lines tables, the landing folder as a stream, JSON schema inference
and the schema store."""
