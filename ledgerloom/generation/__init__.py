"""Seeded generation of personas and ledgers using Spark expressions, without an LLM."""
