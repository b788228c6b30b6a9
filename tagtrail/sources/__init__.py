"""Readers and parsers of the raw inputs: bid-log lines, the two dictionary
text files and stored reply pages of the event services."""
