"""Multi-step pipelines for campaigns, the analytics report and the weekly cycle."""
