"""Multi-step jobs that persist their results and can be safely interrupted and rerun."""
