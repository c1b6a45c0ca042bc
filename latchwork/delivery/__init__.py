"""Send messages to the push service and track their delivery status."""
