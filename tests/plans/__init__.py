"""Tests for job output, input validation and rerun behavior."""
