"""Readers with declared schemas: tables, text files, topics, collections, generators."""
