"""Data quality gates that block bad loads, and reports that diagnose data issues."""
