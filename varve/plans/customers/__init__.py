"""The customer dimension, loaded from full extracts or from a change feed."""
