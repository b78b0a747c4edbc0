"""Restartable batch jobs that take their inputs as arguments and write to a given location."""
