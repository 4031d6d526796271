"""Multi-step batch jobs that write reports or tables to an output directory."""
