"""Table maintenance, data quality and compliance: queued changes, audits, retention and data access requests."""
