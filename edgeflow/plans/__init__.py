"""End-to-end jobs, named queries over table folders, and durable round storage."""
