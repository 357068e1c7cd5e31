"""Seismic event pipeline: landing, bronze, current state, history, governance, table maintenance and reports."""
