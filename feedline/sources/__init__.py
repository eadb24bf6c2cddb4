"""Readers: topic logs, tables under declared schemas, CSV and JDBC."""
