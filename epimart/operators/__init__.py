"""Reusable DataFrame operators: de-duplication, top-k, rolling means, size-checked joins."""
