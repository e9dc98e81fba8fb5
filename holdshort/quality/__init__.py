"""Data quality audits of the raw flights, before any cleaning."""
