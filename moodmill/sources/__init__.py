"""Readers and writers for input files, tables maintained by jobs, saved models and scratch storage."""
