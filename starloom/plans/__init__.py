"""Load plans: jobs that update multiple warehouse tables in a single commit."""
