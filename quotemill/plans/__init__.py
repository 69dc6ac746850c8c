"""Data lake batch jobs. Each reads and writes stored zones, logs its run, and is safe to rerun after an interruption."""
