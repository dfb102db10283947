"""Shared column expressions and distributed helpers used by the operators."""
