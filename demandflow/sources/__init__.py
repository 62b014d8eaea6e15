"""Readers for raw sales data, and the tables that the jobs write."""
