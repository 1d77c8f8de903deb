"""Profile service requests, the response log, and profile extraction from that log."""
