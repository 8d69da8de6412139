"""Idempotent result tables for micro-batch jobs."""
