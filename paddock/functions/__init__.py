"""Column expressions shared by the loads, reports and analyses."""
