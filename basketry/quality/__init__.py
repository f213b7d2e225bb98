"""Data quality: declared checks, failing-row reports and in-depth audits."""
