"""DataFrame operators: validation rules, de-duplication, aggregates, upserts, serving
queries and replay of a scheduler's run log."""
