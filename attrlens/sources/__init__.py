"""Readers and writers for input tables, file directories, job-managed tables, CSV, JSON and JDBC."""
