"""Readers for landing files, stored tables and XSDs."""
