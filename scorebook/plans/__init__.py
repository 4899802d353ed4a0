"""Multi-step jobs that load, revise, clean up and publish tables."""
