"""Column expressions shared by the jobs.  All are built from Spark's own
functions, so they stay inside whole-stage code generation."""
