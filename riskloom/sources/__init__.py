"""Readers and writers: tables, files, documents, databases, web pages and saved models."""
