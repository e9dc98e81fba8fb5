"""Marts and reports over standardised flights, whether raw or curated."""
