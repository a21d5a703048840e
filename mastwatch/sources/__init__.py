"""Data sources and sinks: message topics, landed datasets and warehouse tables."""
