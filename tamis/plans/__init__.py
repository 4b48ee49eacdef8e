"""Batch jobs, one package per domain. Each has a ``queries`` module that runs on a directory of tables."""
