"""Multi-step batch jobs that persist their outputs. Each takes its output folder as an argument."""
