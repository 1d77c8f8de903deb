"""Tests for the reusable DataFrame transformations."""
