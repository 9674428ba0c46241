"""The monthly refresh: its stages, their output files and tables, and the job that runs them."""
