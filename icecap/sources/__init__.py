"""Readers and writers: feed tables, salary files, HTML elements, stored history."""
