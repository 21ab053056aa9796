"""Multi-step batch jobs that write tables or files: loads, audits, reports and maintenance."""
