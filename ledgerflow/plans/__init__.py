"""Load plans: jobs that read sources, apply operators, write tables and record an audit trail."""
