"""Tests for source readers and parsers."""
