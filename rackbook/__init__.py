"""Spark jobs for IT-infrastructure catalogs.

A catalog is one customer's collection of hand-edited workbooks and namespaced YAML
entity documents.  The package cleans, classifies, deduplicates and merges their
records, checks structure and references, migrates between the two document
dialects, and renders and reconciles both sides, as DataFrame jobs over many
catalogs at once.
"""

__all__ = ["registry", "session"]
