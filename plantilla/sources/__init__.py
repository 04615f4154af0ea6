"""Readers and writers for files, landing zone uploads, the catalog, relational tables and document collections."""
