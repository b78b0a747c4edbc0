"""Column expressions shared by the reports, the training jobs and the scorers."""
