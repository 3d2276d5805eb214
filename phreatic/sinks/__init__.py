"""Output sinks: catalog topics, the photo store, the audit table and the webhook."""
