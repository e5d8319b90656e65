"""Shared Column expressions used across the analyses."""
