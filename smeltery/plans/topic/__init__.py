"""Publishing and monitoring for the shop events topic, which is read as a table."""
