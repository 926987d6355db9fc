"""Output tables, and the jobs that create, correct, compact and export them."""
