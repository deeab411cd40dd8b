"""Reusable DataFrame operators: current rows, key checks, ordered lists, stages."""
