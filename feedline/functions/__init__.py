"""Column functions for payloads, display values and message headers."""
