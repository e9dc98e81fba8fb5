"""Arrival delay prediction and airport clustering with Spark ML."""
