"""Readers and writers: broker records, CSV exports, registry, stores."""
