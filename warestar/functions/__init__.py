"""Column expressions used by the warehouse build and the reports."""
