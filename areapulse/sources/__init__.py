"""Declared schemas, source readers, write-once workspace tables and sinks."""
