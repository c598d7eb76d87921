"""Reading raw inputs and writing tables and exports."""
