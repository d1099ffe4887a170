"""Readers for the raw export tables."""

from cogspark.sources.exports import EXPORT_TABLES, Exports, read_export, load_exports

__all__ = ["EXPORT_TABLES", "Exports", "read_export", "load_exports"]
