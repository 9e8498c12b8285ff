"""Pipelines and reports composed from sources, functions and operators."""
