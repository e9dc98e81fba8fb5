"""Pipeline jobs. Each reads input directories, writes output directories and is safe to rerun."""
