"""The import and the alerts as Structured Streaming queries."""
