"""Load plans: jobs that orchestrate the read, transform, validate and publish steps."""
