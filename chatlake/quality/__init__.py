"""Data quality checks that can fail a run, and audits that diagnose data issues."""
