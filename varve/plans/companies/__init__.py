"""The company dimension, its lookup dimensions, and entity resolution for symbols and names."""
