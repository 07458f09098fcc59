"""Readers for tables, SQL files, job specs, holiday calendars, inbound feeds and control totals."""
