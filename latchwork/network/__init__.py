"""Graph analysis of users connected through shared locks and shared devices."""
