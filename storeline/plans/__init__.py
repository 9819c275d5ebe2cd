"""Multi-step jobs that chain operators and write store snapshots."""
