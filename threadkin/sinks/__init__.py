"""Output sinks for messages, JSON documents and serving stores."""
