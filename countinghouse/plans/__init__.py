"""Table definitions and load logic for the bronze, silver and gold layers."""
