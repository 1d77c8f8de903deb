"""Tests for tables, landing files and scratch space."""
