"""Silver and gold table definitions, and the jobs that write and validate them."""
