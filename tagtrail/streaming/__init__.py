"""Structured Streaming jobs: the bid log and the reply pages read as file
streams, with progress and operator state in checkpoints so a restart
neither loses nor repeats input."""
