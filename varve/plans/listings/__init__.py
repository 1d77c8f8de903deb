"""Jobs and reports for the daily exchange and index symbol lists."""
