"""Readers for lake tables, the request queue and the service's own logs."""
