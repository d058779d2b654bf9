"""Reading the raw inputs and storing results."""
